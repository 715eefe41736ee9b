-- Second-system plans, one row per plan id from its latest usable element, without the blocks.
WITH d AS ({current_plan_description_elements})
SELECT isu_plan_id, json_extract_string(e, '$.direction_code') AS direction_code,
       TRY_CAST(json_extract_string(e, '$.edu_program_id') AS BIGINT) AS edu_program_id,
       json_extract_string(e, '$.edu_program_name') AS edu_program_name,
       json_extract_string(e, '$.faculty_name') AS faculty_name,
       TRY_CAST(json_extract_string(e, '$.training_period') AS INTEGER) AS training_period,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.selection_year'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(e, '$.selection_year') AS INTEGER) END AS selection_year,
       fetched_at AS update_ts
FROM d

-- Every 2022/2023 by-year listing row, flattened; rows without a discipline keep null discipline fields.
SELECT plan_id, isu_plan_id, plan_title, academic_year, program_id AS discipline_id,
       CASE WHEN program_id IS NOT NULL AND regexp_full_match(json_extract_string(program, '$.discipline_code'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(program, '$.discipline_code') AS BIGINT) END AS discipline_code,
       CASE WHEN program_id IS NOT NULL
             AND TRY_CAST(json_extract_string(program, '$.credits') AS DECIMAL(38, 9))
                 = floor(TRY_CAST(json_extract_string(program, '$.credits') AS DECIMAL(38, 9)))
            THEN TRY_CAST(TRY_CAST(json_extract_string(program, '$.credits') AS DECIMAL(38, 9)) AS INTEGER) END AS credits,
       fetched_at AS update_ts
FROM year_programs
WHERE academic_year = '2022/2023'

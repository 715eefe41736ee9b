-- Disciplines whose latest markup has no prerequisites or no outcomes (null or empty).
WITH latest AS ({current_latest_disciplines}),
m AS (
    SELECT discipline_id,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.discipline_code'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(body, '$.discipline_code') AS BIGINT) END AS discipline_code,
           coalesce(CASE WHEN json_type(body, '$.prerequisites') = 'ARRAY'
                         THEN json_array_length(body, '$.prerequisites') END, 0) = 0 AS missing_prerequisites,
           coalesce(CASE WHEN json_type(body, '$.outcomes') = 'ARRAY'
                         THEN json_array_length(body, '$.outcomes') END, 0) = 0 AS missing_outcomes
    FROM latest
)
SELECT * FROM m WHERE missing_prerequisites OR missing_outcomes

-- (shared) usable plan detail responses, typed: status 200 and an object body.
SELECT plan_id, fetched_at, body,
       TRY_CAST(json_extract_string(body, '$.ap_isu_id') AS BIGINT) AS isu_id,
       json_extract_string(body, '$.on_check') AS status,
       CASE WHEN TRY_CAST(trim(json_extract_string(body, '$.laboriousness')) AS DECIMAL(38, 9))
                 = floor(TRY_CAST(trim(json_extract_string(body, '$.laboriousness')) AS DECIMAL(38, 9)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(body, '$.laboriousness')) AS DECIMAL(38, 9)) AS INTEGER)
       END AS labor,
       TRY_CAST(json_extract_string(body, '$.academic_plan_in_field_of_study[0].year') AS INTEGER) AS year,
       json_extract_string(body, '$.academic_plan_in_field_of_study[0].qualification') AS qualification,
       json_extract_string(body, '$.academic_plan_in_field_of_study[0].title') AS title,
       TRY_CAST(json_extract_string(body, '$.academic_plan_in_field_of_study[0].training_period') AS INTEGER)
           AS training_period
FROM plan_details
WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'

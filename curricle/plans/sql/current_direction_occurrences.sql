-- (shared) every direction element of every plan list record that parses as an object.
SELECT p.fetched_at,
       TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) AS direction_id,
       TRY_CAST(json_extract_string(x.e, '$.year') AS INTEGER) AS selection_year,
       TRY_CAST(json_extract_string(x.e, '$.ap_isu_id') AS BIGINT) AS isu_id,
       json_extract_string(x.e, '$.title') AS title
FROM plan_pages p,
     LATERAL (SELECT unnest(CAST(json_extract(p.body, '$.academic_plan_in_field_of_study') AS JSON[])) AS e) x
WHERE json_valid(p.body) AND json_type(p.body) = 'OBJECT'
  AND json_type(p.body, '$.academic_plan_in_field_of_study') = 'ARRAY'

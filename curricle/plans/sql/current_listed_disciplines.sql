-- (shared) every discipline element with an id in every plan list record that parses as an object.
SELECT p.fetched_at, TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) AS discipline_id,
       json_extract_string(x.e, '$.description') AS description, json_extract_string(x.e, '$.status') AS status
FROM plan_pages p, LATERAL (SELECT unnest(CAST(json_extract(p.body, '$.wp_in_academic_plan') AS JSON[])) AS e) x
WHERE json_valid(p.body) AND json_type(p.body) = 'OBJECT' AND json_type(p.body, '$.wp_in_academic_plan') = 'ARRAY'
  AND TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) IS NOT NULL

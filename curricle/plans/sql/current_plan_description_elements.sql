-- (shared) latest usable element per second-system plan id (status 200, object body, non-empty result).
SELECT * EXCLUDE (rn) FROM (
    SELECT p.fetched_at, p.body, x.e, TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) AS isu_plan_id,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT)
                              ORDER BY p.fetched_at DESC, p.body DESC) AS rn
    FROM plan_descriptions p,
         LATERAL (SELECT unnest(CAST(json_extract(p.body, '$.result') AS JSON[])) AS e) x
    WHERE p.http_status = 200 AND json_valid(p.body) AND json_type(p.body) = 'OBJECT'
      AND json_type(p.body, '$.result') = 'ARRAY' AND json_array_length(p.body, '$.result') > 0
) WHERE rn = 1 AND isu_plan_id IS NOT NULL

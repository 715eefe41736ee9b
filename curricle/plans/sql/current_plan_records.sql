-- (shared) each plan's current plan list record: object body with an id, greatest fetched_at then body.
SELECT plan_id, fetched_at, body FROM (
    SELECT TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS plan_id, fetched_at, body,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(body, '$.id') AS BIGINT)
                              ORDER BY fetched_at DESC, body DESC) AS rn
    FROM plan_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL
) WHERE rn = 1

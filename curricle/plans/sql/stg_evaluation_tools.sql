-- Tools of the latest tool listing poll, one row per tool id (greatest fetched_at, then body).
WITH last AS (SELECT max(CAST(fetched_at AS DATE)) AS d FROM tool_pages),
recs AS (
    SELECT t.*, TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS tool_id
    FROM tool_pages t, last
    WHERE CAST(t.fetched_at AS DATE) = last.d AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL
)
SELECT tool_id, json_extract_string(body, '$.type') AS tool_type, json_extract_string(body, '$.name') AS name,
       TRY_CAST(json_extract_string(body, '$.wp_id') AS BIGINT) AS discipline_id,
       TRY_CAST(json_extract_string(body, '$.min') AS INTEGER) AS min_points,
       TRY_CAST(json_extract_string(body, '$.max') AS INTEGER) AS max_points,
       TRY_CAST(json_extract_string(body, '$.semester') AS INTEGER) AS semester
FROM (SELECT *, row_number() OVER (PARTITION BY tool_id ORDER BY fetched_at DESC, body DESC) AS rn FROM recs)
WHERE rn = 1

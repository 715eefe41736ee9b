-- Tool versions: a listed tool is kept when it is first or any of its fields changed since its previous listing.
WITH t AS (
    SELECT fetched_at, body, TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS tool_id,
           json_extract_string(body, '$.type') AS tool_type, json_extract_string(body, '$.name') AS name,
           TRY_CAST(json_extract_string(body, '$.wp_id') AS BIGINT) AS discipline_id,
           TRY_CAST(json_extract_string(body, '$.min') AS INTEGER) AS min_points,
           TRY_CAST(json_extract_string(body, '$.max') AS INTEGER) AS max_points,
           TRY_CAST(json_extract_string(body, '$.semester') AS INTEGER) AS semester
    FROM tool_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), m AS (
    SELECT *, row_number() OVER w AS rn,
           lag(struct_pack(tool_type, name, discipline_id, min_points, max_points, semester)) OVER w AS prev
    FROM t WHERE tool_id IS NOT NULL
    WINDOW w AS (PARTITION BY tool_id ORDER BY fetched_at, body)
)
SELECT tool_id, fetched_at AS update_ts, tool_type, name, discipline_id, min_points, max_points, semester
FROM m
WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(tool_type, name, discipline_id, min_points, max_points, semester)

-- Editor dimension from faculty discipline documents: per editor id the greatest field tuple, nulls lowest.
WITH eds AS (
    SELECT unnest(CAST(json_extract(program, '$.editors') AS JSON[])) AS e
    FROM unit_programs
    WHERE json_valid(program) AND json_type(program) = 'OBJECT' AND json_type(program, '$.editors') = 'ARRAY'
), t AS (
    SELECT TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS editor_id,
           json_extract_string(e, '$.username') AS username, json_extract_string(e, '$.first_name') AS first_name,
           json_extract_string(e, '$.last_name') AS last_name, json_extract_string(e, '$.email') AS email,
           json_extract_string(e, '$.isu_number') AS isu_number
    FROM eds
)
SELECT editor_id, username, first_name, last_name, email, isu_number FROM (
    SELECT *, row_number() OVER (PARTITION BY editor_id ORDER BY username DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
        isu_number DESC NULLS LAST) AS rn
    FROM t WHERE editor_id IS NOT NULL
) WHERE rn = 1

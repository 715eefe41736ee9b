-- Latest faculty snapshot: one row per faculty and discipline document (greatest fetched_at, then program text).
WITH last AS (SELECT max(CAST(fetched_at AS DATE)) AS d FROM unit_programs),
docs AS (
    SELECT u.*, TRY_CAST(json_extract_string(program, '$.id') AS BIGINT) AS discipline_id
    FROM unit_programs u, last
    WHERE CAST(u.fetched_at AS DATE) = last.d AND json_valid(program) AND json_type(program) = 'OBJECT'
      AND TRY_CAST(json_extract_string(program, '$.id') AS BIGINT) IS NOT NULL
)
SELECT faculty_id, faculty_title, discipline_id, json_extract_string(program, '$.discipline_code') AS discipline_code,
       json_extract_string(program, '$.title') AS title,
       CAST(CASE WHEN json_type(program, '$.editors') = 'ARRAY' THEN json_array_length(program, '$.editors') END
            AS INTEGER) AS n_editors
FROM (SELECT *, row_number() OVER (PARTITION BY faculty_id, discipline_id
                                   ORDER BY fetched_at DESC, program DESC, faculty_title DESC) AS rn FROM docs)
WHERE rn = 1

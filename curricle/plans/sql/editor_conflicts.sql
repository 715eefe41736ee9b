-- Editor ids whose personal fields differ between faculty documents and usable discipline details.
WITH docs AS (
    SELECT program AS doc FROM unit_programs WHERE json_valid(program) AND json_type(program) = 'OBJECT'
    UNION ALL
    SELECT body FROM discipline_details WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), eds AS (
    SELECT unnest(CAST(json_extract(doc, '$.editors') AS JSON[])) AS e FROM docs
    WHERE json_type(doc, '$.editors') = 'ARRAY'
), t AS (
    SELECT DISTINCT TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS editor_id,
           json_extract_string(e, '$.username') AS username, json_extract_string(e, '$.first_name') AS first_name,
           json_extract_string(e, '$.last_name') AS last_name, json_extract_string(e, '$.email') AS email,
           json_extract_string(e, '$.isu_number') AS isu_number
    FROM eds
)
SELECT editor_id, CAST(count(*) AS BIGINT) AS n_variants,
       coalesce(list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)), CAST([] AS VARCHAR[])) AS emails
FROM t WHERE editor_id IS NOT NULL
GROUP BY editor_id HAVING count(*) > 1

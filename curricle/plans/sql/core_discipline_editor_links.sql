-- Discipline-editor bridge from each discipline's latest usable detail.
WITH latest AS ({current_latest_disciplines}),
eds AS (
    SELECT discipline_id, unnest(CAST(json_extract(body, '$.editors') AS JSON[])) AS e
    FROM latest WHERE json_type(body, '$.editors') = 'ARRAY'
)
SELECT DISTINCT discipline_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS editor_id
FROM eds WHERE TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL

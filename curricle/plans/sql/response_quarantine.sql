-- Unusable landed rows with the first reason that applies.
WITH keyed AS (
    SELECT 'plan_details' AS source, fetched_at, landed_at, plan_id AS key_id, http_status, body,
           TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NULL AS no_key FROM plan_details
    UNION ALL
    SELECT 'discipline_details', fetched_at, landed_at, discipline_id, http_status, body,
           TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NULL FROM discipline_details
    UNION ALL
    SELECT 'plan_descriptions', fetched_at, landed_at, isu_plan_id, http_status, body,
           coalesce(json_array_length(body, '$.result'), 0) = 0 OR json_type(body, '$.result') <> 'ARRAY'
    FROM plan_descriptions
), paged AS (
    SELECT 'plan_pages' AS source, fetched_at, landed_at, CAST(NULL AS BIGINT) AS key_id,
           CAST(NULL AS INTEGER) AS http_status, body,
           TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NULL AS no_key FROM plan_pages
    UNION ALL
    SELECT 'tool_pages', fetched_at, landed_at, NULL, NULL, body,
           TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NULL FROM tool_pages
), marked AS (
    SELECT source, fetched_at, landed_at, key_id, http_status,
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN body IS NULL THEN 'null_body'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
                WHEN no_key THEN 'no_key' END AS reason
    FROM keyed
    UNION ALL
    SELECT source, fetched_at, landed_at, key_id, http_status,
           CASE WHEN body IS NULL THEN 'null_body'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
                WHEN no_key THEN 'no_key' END
    FROM paged
)
SELECT * FROM marked WHERE reason IS NOT NULL

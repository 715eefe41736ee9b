-- Per landing table: latest fetch and landing, rows of the latest poll date and failures among them.
WITH all_rows AS (
    SELECT 'plan_pages' AS source, fetched_at, landed_at, FALSE AS failed FROM plan_pages
    UNION ALL SELECT 'plan_details', fetched_at, landed_at, coalesce(http_status <> 200, TRUE) FROM plan_details
    UNION ALL SELECT 'discipline_details', fetched_at, landed_at, coalesce(http_status <> 200, TRUE) FROM discipline_details
    UNION ALL SELECT 'unit_programs', fetched_at, landed_at, FALSE FROM unit_programs
    UNION ALL SELECT 'year_programs', fetched_at, landed_at, FALSE FROM year_programs
    UNION ALL SELECT 'tool_pages', fetched_at, landed_at, FALSE FROM tool_pages
    UNION ALL SELECT 'plan_descriptions', fetched_at, landed_at, coalesce(http_status <> 200, TRUE) FROM plan_descriptions
), latest AS (
    SELECT source, max(fetched_at) AS last_fetched, max(landed_at) AS last_landed FROM all_rows GROUP BY source
)
SELECT l.source, l.last_fetched, l.last_landed, CAST(l.last_fetched AS DATE) AS last_poll,
       CAST(count(*) AS BIGINT) AS rows_last_poll,
       CAST(count(*) FILTER (WHERE r.failed) AS BIGINT) AS failed_last_poll
FROM latest l
JOIN all_rows r ON r.source = l.source AND CAST(r.fetched_at AS DATE) = CAST(l.last_fetched AS DATE)
GROUP BY l.source, l.last_fetched, l.last_landed

-- Per landing table and poll date: rows, rows landing more than an hour after fetch, largest delay in hours.
WITH all_rows AS (
    SELECT 'plan_pages' AS source, fetched_at, landed_at FROM plan_pages
    UNION ALL SELECT 'plan_details', fetched_at, landed_at FROM plan_details
    UNION ALL SELECT 'discipline_details', fetched_at, landed_at FROM discipline_details
    UNION ALL SELECT 'unit_programs', fetched_at, landed_at FROM unit_programs
    UNION ALL SELECT 'year_programs', fetched_at, landed_at FROM year_programs
    UNION ALL SELECT 'tool_pages', fetched_at, landed_at FROM tool_pages
    UNION ALL SELECT 'plan_descriptions', fetched_at, landed_at FROM plan_descriptions
)
SELECT source, CAST(fetched_at AS DATE) AS poll_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS BIGINT) AS late,
       max(epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS max_delay_hours
FROM all_rows
GROUP BY source, CAST(fetched_at AS DATE)

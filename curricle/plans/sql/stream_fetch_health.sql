-- Requests and failures of the keyed feeds per source and hour of fetch.
WITH rows AS (
    SELECT 'plan_details' AS source, fetched_at, http_status FROM plan_details
    UNION ALL SELECT 'discipline_details', fetched_at, http_status FROM discipline_details
    UNION ALL SELECT 'plan_descriptions', fetched_at, http_status FROM plan_descriptions
)
SELECT source, date_trunc('hour', fetched_at) AS window_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE coalesce(http_status <> 200, TRUE)) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE coalesce(http_status <> 200, TRUE)) AS DOUBLE) / count(*) AS failure_ratio
FROM rows GROUP BY source, date_trunc('hour', fetched_at)

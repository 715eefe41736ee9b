-- Per detail poll date: disciplines with a usable detail so far and those with both markup lists filled.
WITH dates AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS report_date FROM discipline_details),
u AS (
    SELECT discipline_id, fetched_at, body FROM discipline_details
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), state AS (
    SELECT d.report_date, u.body,
           row_number() OVER (PARTITION BY d.report_date, u.discipline_id ORDER BY u.fetched_at DESC, u.body DESC) AS rn
    FROM dates d JOIN u ON CAST(u.fetched_at AS DATE) <= d.report_date
), agg AS (
    SELECT report_date, count(*) AS total,
           count(*) FILTER (WHERE json_type(body, '$.prerequisites') = 'ARRAY'
                              AND json_array_length(body, '$.prerequisites') > 0
                              AND json_type(body, '$.outcomes') = 'ARRAY'
                              AND json_array_length(body, '$.outcomes') > 0) AS complete
    FROM state WHERE rn = 1 GROUP BY report_date
)
SELECT d.report_date, CAST(coalesce(total, 0) AS BIGINT) AS total, CAST(coalesce(complete, 0) AS BIGINT) AS complete,
       CAST(complete AS DOUBLE) / nullif(total, 0) AS ratio
FROM dates d LEFT JOIN agg USING (report_date)

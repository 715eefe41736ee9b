-- Per poll date: disciplines listed so far and those whose state in force has a description.
WITH dates AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS report_date FROM plan_pages),
e AS ({current_listed_disciplines}),
state AS (
    SELECT d.report_date, e.description,
           row_number() OVER (PARTITION BY d.report_date, e.discipline_id
                              ORDER BY e.fetched_at DESC, e.description DESC NULLS LAST) AS rn
    FROM dates d JOIN e ON CAST(e.fetched_at AS DATE) <= d.report_date
), agg AS (
    SELECT report_date, count(*) AS total, count(description) AS filled FROM state WHERE rn = 1 GROUP BY report_date
)
SELECT d.report_date, CAST(coalesce(total, 0) AS BIGINT) AS total, CAST(coalesce(filled, 0) AS BIGINT) AS filled,
       CAST(filled AS DOUBLE) / nullif(total, 0) AS ratio
FROM dates d LEFT JOIN agg USING (report_date)

-- Count and share of current 2023 plans whose workload misses the level's norm (bachelor 240, master 120).
WITH cur AS ({current_plans}),
flagged AS (
    SELECT *, coalesce((qualification = 'bachelor' AND labor <> 240) OR (qualification = 'master' AND labor <> 120),
                       FALSE) AS wrong
    FROM cur WHERE year = 2023
)
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE wrong) AS BIGINT) AS incorrect,
       CAST(count(*) FILTER (WHERE wrong) AS DOUBLE) / nullif(count(*), 0) AS ratio
FROM flagged

-- Share of current 2023 plans whose status is exactly 'verified'.
WITH cur AS ({current_plans})
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status = 'verified') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE status = 'verified') AS DOUBLE) / nullif(count(*), 0) AS ratio
FROM cur WHERE year = 2023

-- The 20 disciplines listed in the most current plans, ties by smaller id.
WITH links AS ({core_plan_discipline_links}),
counts AS (SELECT discipline_id, CAST(count(DISTINCT plan_id) AS BIGINT) AS n_plans FROM links GROUP BY discipline_id)
SELECT CAST(row_number() OVER (ORDER BY n_plans DESC, discipline_id) AS INTEGER) AS rank, discipline_id, n_plans
FROM counts
ORDER BY n_plans DESC, discipline_id
LIMIT 20

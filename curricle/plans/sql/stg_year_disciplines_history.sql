-- 2023/2024 by-year listings stored only when that plan's exact listing was not seen before.
WITH listings AS (
    SELECT plan_id, academic_year, fetched_at, max(isu_plan_id) AS isu_plan_id, max(plan_title) AS plan_title,
           list_sort(list(DISTINCT program_id) FILTER (WHERE program_id IS NOT NULL)) AS program_ids
    FROM year_programs WHERE academic_year = '2023/2024'
    GROUP BY plan_id, academic_year, fetched_at
)
SELECT plan_id, academic_year, min(fetched_at) AS first_seen, isu_plan_id, plan_title,
       coalesce(program_ids, CAST([] AS BIGINT[])) AS program_ids
FROM listings GROUP BY plan_id, academic_year, isu_plan_id, plan_title, program_ids

-- Plan dimension: faculty resolved by exact title against the faculty dimension, level from training period.
WITH d AS ({stg_plan_descriptions}), units AS ({dim_units}),
titles AS (SELECT unit_title, min(faculty_id) AS unit_id FROM units GROUP BY unit_title)
SELECT d.isu_plan_id, d.direction_code, d.edu_program_id, d.edu_program_name, d.selection_year, t.unit_id,
       CAST(CASE d.training_period WHEN 2 THEN 1 WHEN 4 THEN 2 WHEN 5 THEN 3 END AS BIGINT) AS level_id
FROM d LEFT JOIN titles t ON d.faculty_name = t.unit_title

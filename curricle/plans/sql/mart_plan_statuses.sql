-- Per programme, year, faculty, level, plan and status: distinct codes and described disciplines.
WITH plans AS ({current_plans}), links AS ({core_plan_discipline_links}), cur AS ({core_current_disciplines}),
rows AS (
    SELECT p.title AS edu_program_name, p.year AS selection_year,
           json_extract_string(p.body, '$.academic_plan_in_field_of_study[0].structural_unit') AS unit_title,
           p.qualification AS level_name, p.plan_id AS up_id,
           CASE c.wp_status WHEN 'AC' THEN 'approved' WHEN 'AR' THEN 'archived' WHEN 'EX' THEN 'under review'
                            WHEN 'RE' THEN 'in rework' ELSE 'in progress' END AS state_name,
           c.discipline_code, c.wp_id, c.wp_description
    FROM links l JOIN cur c ON l.discipline_id = c.wp_id JOIN plans p ON p.plan_id = l.plan_id
)
SELECT edu_program_name, selection_year, unit_title, level_name, up_id, state_name,
       CAST(count(DISTINCT discipline_code) AS BIGINT) AS state_count,
       CAST(count(DISTINCT CASE WHEN wp_description IS NOT NULL THEN wp_id END) AS BIGINT) AS annotated
FROM rows GROUP BY ALL

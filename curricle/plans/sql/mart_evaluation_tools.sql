-- Tools of disciplines linked to eligible current plans (bachelor after 2018, master after 2020, specialist).
WITH plans AS ({current_plans}), links AS ({core_plan_discipline_links}), tools AS ({stg_evaluation_tools}),
cur AS ({core_current_disciplines}), units AS ({dim_units})
SELECT p.plan_id AS up_id, p.title AS edu_program_name, p.qualification AS level_name, p.year AS selection_year,
       json_extract_string(p.body, '$.academic_plan_in_field_of_study[0].structural_unit') AS up_unit,
       l.discipline_id, c.discipline_code, c.wp_title, u.unit_title AS disc_unit,
       CASE WHEN c.wp_id IS NULL THEN NULL WHEN c.wp_status = 'AC' THEN 'approved' WHEN c.wp_status = 'AR' THEN 'archived'
            WHEN c.wp_status = 'EX' THEN 'under review' WHEN c.wp_status = 'RE' THEN 'in rework'
            ELSE 'in progress' END AS state_name,
       t.tool_type, t.tool_id
FROM plans p JOIN links l ON l.plan_id = p.plan_id JOIN tools t ON t.discipline_id = l.discipline_id
     LEFT JOIN cur c ON c.wp_id = l.discipline_id LEFT JOIN units u ON u.faculty_id = c.unit_id
WHERE (p.qualification = 'bachelor' AND p.year > 2018) OR (p.qualification = 'master' AND p.year > 2020)
   OR p.qualification = 'specialist'

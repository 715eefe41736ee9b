-- Per current 2022 plan and linked discipline: detail, faculty, status, flags, markup and editor counts, link.
WITH plans AS (SELECT * FROM ({current_plans}) WHERE year = 2022),
links AS ({core_plan_discipline_links}), cur AS ({core_current_disciplines}), units AS ({dim_units}),
latest AS ({current_latest_disciplines}), ed AS ({core_discipline_editor_links}),
eds AS (SELECT discipline_id, count(DISTINCT editor_id) AS n FROM ed GROUP BY discipline_id)
SELECT p.plan_id AS up_id, p.title AS edu_program_name, l.discipline_id, c.discipline_code, c.wp_title, u.unit_title,
       CASE WHEN c.wp_id IS NULL THEN NULL WHEN c.wp_status = 'AC' THEN 'approved' WHEN c.wp_status = 'AR' THEN 'archived'
            WHEN c.wp_status = 'EX' THEN 'under review' WHEN c.wp_status = 'RE' THEN 'in rework'
            ELSE 'in progress' END AS state_name,
       CAST(CASE WHEN c.wp_description IS NOT NULL THEN 1 ELSE 0 END AS SMALLINT) AS description_flag,
       CAST(CASE WHEN json_type(m.body, '$.prerequisites') = 'ARRAY' THEN json_array_length(m.body, '$.prerequisites') END
            AS INTEGER) AS prerequisites_cnt,
       CAST(CASE WHEN json_type(m.body, '$.outcomes') = 'ARRAY' THEN json_array_length(m.body, '$.outcomes') END
            AS INTEGER) AS outcomes_cnt,
       CAST(coalesce(e.n, 0) AS BIGINT) AS number_of_editors,
       '/work-program/' || CAST(l.discipline_id AS VARCHAR) AS link
FROM plans p LEFT JOIN links l ON l.plan_id = p.plan_id LEFT JOIN cur c ON c.wp_id = l.discipline_id
     LEFT JOIN units u ON u.faculty_id = c.unit_id LEFT JOIN latest m ON m.discipline_id = l.discipline_id
     LEFT JOIN eds e ON e.discipline_id = l.discipline_id

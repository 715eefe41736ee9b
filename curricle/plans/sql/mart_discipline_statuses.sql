-- Per current discipline: status label, faculty title, description flag and editor count.
WITH cur AS ({core_current_disciplines}), units AS ({dim_units}), links AS ({core_discipline_editor_links}),
eds AS (SELECT discipline_id, count(DISTINCT editor_id) AS n FROM links GROUP BY discipline_id)
SELECT c.wp_id, c.discipline_code, c.wp_title,
       CASE c.wp_status WHEN 'AC' THEN 'approved' WHEN 'AR' THEN 'archived' WHEN 'EX' THEN 'under review'
                        WHEN 'RE' THEN 'in rework' ELSE 'in progress' END AS state_name,
       u.unit_title, CAST(CASE WHEN c.wp_description IS NOT NULL THEN 1 ELSE 0 END AS SMALLINT) AS description_flag,
       CAST(coalesce(e.n, 0) AS BIGINT) AS number_of_editors
FROM cur c LEFT JOIN units u ON c.unit_id = u.faculty_id LEFT JOIN eds e ON e.discipline_id = c.wp_id

-- Per linked editor: current disciplines edited and how many are approved.
WITH links AS ({core_discipline_editor_links}),
cur AS ({core_current_disciplines}),
eds AS ({dim_editors})
SELECT l.editor_id, e.last_name, CAST(count(DISTINCT l.discipline_id) AS BIGINT) AS n_disciplines,
       CAST(count(DISTINCT l.discipline_id) FILTER (WHERE c.wp_status = 'AC') AS BIGINT) AS n_approved
FROM links l LEFT JOIN cur c ON l.discipline_id = c.wp_id LEFT JOIN eds e ON l.editor_id = e.editor_id
GROUP BY l.editor_id, e.last_name

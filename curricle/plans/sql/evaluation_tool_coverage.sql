-- Per current discipline: evaluation tools of the latest listing by type; none gives (null, 0).
WITH cur AS ({core_current_disciplines}), tools AS ({stg_evaluation_tools})
SELECT c.wp_id AS discipline_id, t.tool_type, CAST(count(t.tool_id) AS BIGINT) AS n_tools
FROM cur c LEFT JOIN tools t ON t.discipline_id = c.wp_id
GROUP BY c.wp_id, t.tool_type

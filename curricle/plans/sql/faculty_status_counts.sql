-- Current disciplines per faculty and decoded status, with the faculty title.
WITH cur AS ({core_current_disciplines}), units AS ({dim_units})
SELECT c.unit_id, c.wp_status, u.unit_title, CAST(count(*) AS BIGINT) AS n,
       CAST(count(c.wp_description) AS BIGINT) AS n_described
FROM cur c LEFT JOIN units u ON c.unit_id = u.faculty_id
GROUP BY c.unit_id, c.wp_status, u.unit_title

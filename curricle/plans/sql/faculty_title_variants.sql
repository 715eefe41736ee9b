-- Every landed spelling of each faculty title with count, share and whether the dimension chose it.
WITH counts AS (SELECT faculty_id, faculty_title, count(*) AS n FROM unit_programs GROUP BY ALL),
totals AS (SELECT faculty_id, sum(n) AS total FROM counts GROUP BY faculty_id),
units AS ({dim_units})
SELECT c.faculty_id, c.faculty_title, CAST(c.n AS BIGINT) AS n_rows, CAST(c.n AS DOUBLE) / t.total AS share,
       c.faculty_title = u.unit_title AS chosen
FROM counts c JOIN totals t USING (faculty_id) JOIN units u USING (faculty_id)

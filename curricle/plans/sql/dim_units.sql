-- Faculty dimension: each faculty's most frequent title as landed, ties to the smallest title.
WITH counts AS (SELECT faculty_id, faculty_title, count(*) AS n FROM unit_programs GROUP BY faculty_id, faculty_title)
SELECT faculty_id, faculty_title AS unit_title FROM (
    SELECT *, row_number() OVER (PARTITION BY faculty_id ORDER BY n DESC, faculty_title) AS rn FROM counts
) WHERE rn = 1

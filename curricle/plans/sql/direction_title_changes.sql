-- Directions with more than one title (null counts as a title) for one intake year.
WITH occ AS ({current_direction_occurrences}),
k AS (SELECT * FROM occ WHERE direction_id IS NOT NULL AND selection_year IS NOT NULL),
n AS (
    SELECT direction_id, selection_year,
           count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_titles
    FROM k GROUP BY direction_id, selection_year
), firsts AS (
    SELECT direction_id, selection_year, title AS first_title FROM (
        SELECT *, row_number() OVER (PARTITION BY direction_id, selection_year
                                     ORDER BY fetched_at, title DESC NULLS LAST) AS rn FROM k) WHERE rn = 1
), lasts AS (
    SELECT direction_id, selection_year, title AS last_title FROM (
        SELECT *, row_number() OVER (PARTITION BY direction_id, selection_year
                                     ORDER BY fetched_at DESC, title DESC NULLS LAST) AS rn FROM k) WHERE rn = 1
)
SELECT n.direction_id, n.selection_year, CAST(n.n_titles AS BIGINT) AS n_titles, f.first_title, l.last_title
FROM n JOIN firsts f USING (direction_id, selection_year) JOIN lasts l USING (direction_id, selection_year)
WHERE n.n_titles > 1

-- Direction dimension: per (direction, intake year) the newest occurrence, ties to the greatest title, then isu id.
WITH occ AS ({current_direction_occurrences})
SELECT direction_id, selection_year, isu_id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY direction_id, selection_year
                                 ORDER BY fetched_at DESC, title DESC NULLS LAST, isu_id DESC NULLS LAST) AS rn
    FROM occ WHERE direction_id IS NOT NULL AND selection_year IS NOT NULL
) WHERE rn = 1

-- Discipline codes held by more than one current discipline, with the sorted ids.
WITH cur AS ({core_current_disciplines})
SELECT discipline_code, CAST(count(DISTINCT wp_id) AS BIGINT) AS n_ids, list_sort(list(DISTINCT wp_id)) AS ids
FROM cur WHERE discipline_code IS NOT NULL
GROUP BY discipline_code HAVING count(DISTINCT wp_id) > 1

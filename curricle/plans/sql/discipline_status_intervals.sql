-- Every discipline-in-direction version with [valid_from, valid_to) and a current flag.
WITH h AS ({core_discipline_history})
SELECT discipline_id, direction_id, update_ts AS valid_from, lead(update_ts) OVER w AS valid_to,
       lead(update_ts) OVER w IS NULL AS is_current, status
FROM h WINDOW w AS (PARTITION BY discipline_id, direction_id ORDER BY update_ts)

-- Every stored plan version with [valid_from, valid_to) and a current flag.
WITH h AS ({core_plan_history})
SELECT plan_id, update_ts AS valid_from, lead(update_ts) OVER w AS valid_to,
       lead(update_ts) OVER w IS NULL AS is_current, status, labor
FROM h WINDOW w AS (PARTITION BY plan_id ORDER BY update_ts)

-- Consecutive stored plan versions: old and new status and workload.
WITH h AS ({core_plan_history}),
paired AS (
    SELECT plan_id, update_ts, status, labor,
           lag(status) OVER w AS old_status, lag(labor) OVER w AS old_labor, row_number() OVER w AS n
    FROM h WINDOW w AS (PARTITION BY plan_id ORDER BY update_ts)
)
SELECT plan_id, update_ts AS changed_at, old_status, status AS new_status, old_labor, labor AS new_labor
FROM paired WHERE n > 1

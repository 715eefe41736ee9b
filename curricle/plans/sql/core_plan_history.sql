-- Plan versions: a usable response is kept when it is the plan's first or its
-- (status, workload) differs, null-safely, from the previous usable response.
WITH u AS ({current_usable_plan_details}),
marked AS (
    SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS prev_status, lag(labor) OVER w AS prev_labor
    FROM u WINDOW w AS (PARTITION BY plan_id ORDER BY fetched_at, body)
)
SELECT plan_id, fetched_at AS update_ts, isu_id, status, labor, year, qualification
FROM marked
WHERE rn = 1 OR status IS DISTINCT FROM prev_status OR labor IS DISTINCT FROM prev_labor

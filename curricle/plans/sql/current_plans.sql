-- (shared) current usable plan detail per plan: greatest fetched_at, then greatest body.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM ({current_usable_plan_details})
) WHERE rn = 1

-- Status transitions (workload-only changes excluded) per month of change.
WITH c AS ({kpi_plan_changes})
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, old_status, new_status, CAST(count(*) AS BIGINT) AS n
FROM c WHERE old_status IS DISTINCT FROM new_status
GROUP BY ALL

-- Current plans (any year) whose workload misses their level's norm.
WITH cur AS ({current_plans})
SELECT plan_id, year, qualification, labor,
       CASE qualification WHEN 'bachelor' THEN 240 WHEN 'master' THEN 120 END AS expected
FROM cur
WHERE labor IS NOT NULL AND ((qualification = 'bachelor' AND labor <> 240) OR (qualification = 'master' AND labor <> 120))

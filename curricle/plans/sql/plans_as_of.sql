-- The plan version in force at 2024-01-01 00:00:00.
WITH iv AS ({plan_version_intervals})
SELECT plan_id, status, labor, valid_from FROM iv
WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-01-01 00:00:00' < valid_to)

-- Per plan and academic year: distinct disciplines and their credits in the latest by-year listing.
WITH newest AS (
    SELECT plan_id, academic_year, max(fetched_at) AS ts FROM year_programs GROUP BY plan_id, academic_year
), listing AS (
    SELECT y.* FROM year_programs y
    JOIN newest n ON y.plan_id = n.plan_id AND y.academic_year = n.academic_year AND y.fetched_at = n.ts
), one AS (
    SELECT plan_id, academic_year, program_id, max(program) AS program
    FROM listing WHERE program_id IS NOT NULL GROUP BY plan_id, academic_year, program_id
), credits AS (
    SELECT plan_id, academic_year, count(*) AS n,
           sum(CASE WHEN TRY_CAST(json_extract_string(program, '$.credits') AS DECIMAL(38, 9))
                         = floor(TRY_CAST(json_extract_string(program, '$.credits') AS DECIMAL(38, 9)))
                    THEN TRY_CAST(json_extract_string(program, '$.credits') AS DECIMAL(38, 9)) END) AS c
    FROM one GROUP BY plan_id, academic_year
)
SELECT n.plan_id, n.academic_year, CAST(coalesce(c.n, 0) AS BIGINT) AS n_disciplines,
       CAST(coalesce(c.c, 0) AS BIGINT) AS credits
FROM newest n LEFT JOIN credits c ON n.plan_id = c.plan_id AND n.academic_year = c.academic_year

-- Per current plan with a second-system id: disciplines listed, in blocks, in both, and their Jaccard share.
WITH plans AS (SELECT plan_id, isu_id FROM ({current_plans}) WHERE isu_id IS NOT NULL),
listed AS (SELECT DISTINCT plan_id, discipline_id FROM ({core_plan_discipline_links})),
blocks AS (
    SELECT DISTINCT p.plan_id, b.discipline_id
    FROM ({stg_plan_blocks}) b JOIN plans p ON p.isu_id = b.isu_plan_id WHERE b.discipline_id IS NOT NULL
), both_sides AS (
    SELECT coalesce(l.plan_id, b.plan_id) AS plan_id, l.discipline_id IS NOT NULL AS in_list,
           b.discipline_id IS NOT NULL AS in_blocks
    FROM listed l FULL OUTER JOIN blocks b ON l.plan_id = b.plan_id AND l.discipline_id = b.discipline_id
), per AS (
    SELECT plan_id, count(*) FILTER (WHERE in_list) AS n_listed, count(*) FILTER (WHERE in_blocks) AS n_in_blocks,
           count(*) FILTER (WHERE in_list AND in_blocks) AS n_both
    FROM both_sides GROUP BY plan_id
)
SELECT p.plan_id, p.isu_id AS isu_plan_id, CAST(coalesce(n_listed, 0) AS BIGINT) AS n_listed,
       CAST(coalesce(n_in_blocks, 0) AS BIGINT) AS n_in_blocks, CAST(coalesce(n_both, 0) AS BIGINT) AS n_both,
       CAST(coalesce(n_both, 0) AS DOUBLE)
           / nullif(coalesce(n_listed, 0) + coalesce(n_in_blocks, 0) - coalesce(n_both, 0), 0) AS jaccard
FROM plans p LEFT JOIN per USING (plan_id)

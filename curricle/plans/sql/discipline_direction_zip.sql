-- Current discipline and direction lists of each plan unnested in lockstep, shorter list padded with nulls.
WITH cur AS ({current_plan_records}),
arrs AS (
    SELECT plan_id,
           coalesce(CASE WHEN json_type(body, '$.wp_in_academic_plan') = 'ARRAY'
                         THEN CAST(json_extract(body, '$.wp_in_academic_plan') AS JSON[]) END, []) AS d,
           coalesce(CASE WHEN json_type(body, '$.academic_plan_in_field_of_study') = 'ARRAY'
                         THEN CAST(json_extract(body, '$.academic_plan_in_field_of_study') AS JSON[]) END, []) AS r
    FROM cur
), pos AS (
    SELECT plan_id, d, r, unnest(range(1, greatest(len(d), len(r)) + 1)) AS i FROM arrs
)
SELECT plan_id, CAST(i AS INTEGER) AS pos,
       TRY_CAST(json_extract_string(d[i], '$.id') AS BIGINT) AS discipline_id,
       TRY_CAST(json_extract_string(r[i], '$.id') AS BIGINT) AS direction_id
FROM pos

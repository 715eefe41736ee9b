-- Current plan-discipline bridge: distinct non-null discipline ids of each plan's current record.
WITH cur AS ({current_plan_records}),
items AS (
    SELECT plan_id, unnest(CAST(json_extract(body, '$.wp_in_academic_plan') AS JSON[])) AS e
    FROM cur WHERE json_type(body, '$.wp_in_academic_plan') = 'ARRAY'
)
SELECT DISTINCT plan_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS discipline_id
FROM items WHERE TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL

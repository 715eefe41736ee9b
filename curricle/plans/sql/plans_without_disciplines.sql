-- Plans whose current listing has a null list, an empty list, or no element with an id.
WITH cur AS ({current_plan_records})
SELECT plan_id,
       CASE WHEN coalesce(json_type(body, '$.wp_in_academic_plan'), 'NULL') <> 'ARRAY' THEN 'null'
            WHEN json_array_length(body, '$.wp_in_academic_plan') = 0 THEN 'empty'
            ELSE 'no_ids' END AS list_state,
       fetched_at AS last_seen
FROM cur
WHERE coalesce(json_type(body, '$.wp_in_academic_plan'), 'NULL') <> 'ARRAY'
   OR json_array_length(body, '$.wp_in_academic_plan') = 0
   OR NOT EXISTS (
        SELECT 1 FROM (SELECT unnest(CAST(json_extract(body, '$.wp_in_academic_plan') AS JSON[])) AS e) x
        WHERE TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) IS NOT NULL)

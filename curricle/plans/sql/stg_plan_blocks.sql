-- Latest second-system discipline blocks, one row per block, module and discipline entry.
WITH d AS ({current_plan_description_elements}),
blocks AS (
    SELECT d.isu_plan_id, b.i AS block_no, b.blk
    FROM d, LATERAL (SELECT unnest(CAST(json_extract(d.e, '$.disciplines_blocks') AS JSON[])) AS blk,
                            generate_subscripts(CAST(json_extract(d.e, '$.disciplines_blocks') AS JSON[]), 1) AS i) b
    WHERE json_type(d.e, '$.disciplines_blocks') = 'ARRAY'
), modules AS (
    SELECT isu_plan_id, block_no, json_extract_string(blk, '$.name') AS block_name, m.i AS module_no, m.mdl
    FROM blocks, LATERAL (SELECT unnest(CAST(json_extract(blk, '$.modules') AS JSON[])) AS mdl,
                                 generate_subscripts(CAST(json_extract(blk, '$.modules') AS JSON[]), 1) AS i) m
    WHERE json_type(blk, '$.modules') = 'ARRAY'
)
SELECT isu_plan_id, CAST(block_no AS INTEGER) AS block_no, CAST(module_no AS INTEGER) AS module_no, block_name,
       json_extract_string(mdl, '$.name') AS module_name,
       TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) AS discipline_id,
       json_extract_string(x.e, '$.title') AS title,
       TRY_CAST(json_extract_string(x.e, '$.credits') AS INTEGER) AS credits
FROM modules, LATERAL (SELECT unnest(CAST(json_extract(mdl, '$.disciplines') AS JSON[])) AS e) x
WHERE json_type(mdl, '$.disciplines') = 'ARRAY'

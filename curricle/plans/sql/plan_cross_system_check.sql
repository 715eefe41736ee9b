-- Current plans against their second-system description: match, year, training period and title.
WITH cur AS ({current_plans}),
elems AS (
    SELECT p.fetched_at, p.body, x.e
    FROM plan_descriptions p,
         LATERAL (SELECT unnest(CAST(json_extract(p.body, '$.result') AS JSON[])) AS e) x
    WHERE p.http_status = 200 AND json_valid(p.body) AND json_type(p.body) = 'OBJECT'
      AND json_type(p.body, '$.result') = 'ARRAY' AND json_array_length(p.body, '$.result') > 0
), latest AS (
    SELECT * FROM (
        SELECT TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS isu_plan_id,
               CASE WHEN regexp_full_match(json_extract_string(e, '$.selection_year'), '[0-9]+')
                    THEN TRY_CAST(json_extract_string(e, '$.selection_year') AS INTEGER) END AS selection_year,
               TRY_CAST(json_extract_string(e, '$.training_period') AS INTEGER) AS training_period,
               json_extract_string(e, '$.edu_program_name') AS edu_program_name,
               row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
                                  ORDER BY fetched_at DESC, body DESC) AS rn
        FROM elems
    ) WHERE rn = 1 AND isu_plan_id IS NOT NULL
)
SELECT c.plan_id, c.isu_id AS isu_plan_id, d.isu_plan_id IS NOT NULL AS matched,
       c.year = d.selection_year AS year_equal, c.training_period = d.training_period AS period_equal,
       c.title = d.edu_program_name AS title_equal
FROM cur c LEFT JOIN latest d ON c.isu_id = d.isu_plan_id
WHERE c.isu_id IS NOT NULL

-- Insert-only disciplines: per discipline and direction the entry of its first listing.
WITH recs AS (
    SELECT TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS plan_id, fetched_at, body
    FROM plan_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL
), winners AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plan_id, CAST(fetched_at AS DATE)
                                                ORDER BY fetched_at DESC, body DESC) AS rn FROM recs) WHERE rn = 1
), pairs AS (
    SELECT w.fetched_at, TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) AS discipline_id,
           json_extract_string(x.e, '$.status') AS status, json_extract_string(x.e, '$.title') AS title,
           TRY_CAST(json_extract_string(y.r, '$.id') AS BIGINT) AS direction_id
    FROM winners w,
         LATERAL (SELECT unnest(CAST(json_extract(w.body, '$.wp_in_academic_plan') AS JSON[])) AS e) x,
         LATERAL (SELECT unnest(CAST(json_extract(w.body, '$.academic_plan_in_field_of_study') AS JSON[])) AS r) y
    WHERE json_type(w.body, '$.wp_in_academic_plan') = 'ARRAY'
      AND json_type(w.body, '$.academic_plan_in_field_of_study') = 'ARRAY'
)
SELECT discipline_id, direction_id, fetched_at AS first_seen, status, title FROM (
    SELECT *, row_number() OVER (PARTITION BY discipline_id, direction_id
                                 ORDER BY fetched_at, status DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM pairs WHERE discipline_id IS NOT NULL AND direction_id IS NOT NULL
) WHERE rn = 1

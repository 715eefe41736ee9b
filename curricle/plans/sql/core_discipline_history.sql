-- Discipline-in-direction versions from each plan's winning record per poll date, kept on status or description change.
WITH recs AS (
    SELECT TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS plan_id, fetched_at, body
    FROM plan_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS NOT NULL
), winners AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plan_id, CAST(fetched_at AS DATE)
                                                ORDER BY fetched_at DESC, body DESC) AS rn FROM recs) WHERE rn = 1
), pairs AS (
    SELECT CAST(w.fetched_at AS DATE) AS day, w.fetched_at,
           TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) AS discipline_id,
           json_extract_string(x.e, '$.discipline_code') AS code, json_extract_string(x.e, '$.title') AS title,
           json_extract_string(x.e, '$.description') AS description, json_extract_string(x.e, '$.status') AS status,
           TRY_CAST(json_extract_string(y.r, '$.id') AS BIGINT) AS direction_id,
           TRY_CAST(json_extract_string(y.r, '$.ap_isu_id') AS BIGINT) AS direction_isu_id
    FROM winners w,
         LATERAL (SELECT unnest(CAST(json_extract(w.body, '$.wp_in_academic_plan') AS JSON[])) AS e) x,
         LATERAL (SELECT unnest(CAST(json_extract(w.body, '$.academic_plan_in_field_of_study') AS JSON[])) AS r) y
    WHERE json_type(w.body, '$.wp_in_academic_plan') = 'ARRAY'
      AND json_type(w.body, '$.academic_plan_in_field_of_study') = 'ARRAY'
), per_day AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY discipline_id, direction_id, day
                                     ORDER BY status DESC NULLS LAST, description DESC NULLS LAST, fetched_at DESC,
                                              title DESC NULLS LAST, code DESC NULLS LAST,
                                              direction_isu_id DESC NULLS LAST) AS rn
        FROM pairs WHERE discipline_id IS NOT NULL AND direction_id IS NOT NULL
    ) WHERE rn = 1
), marked AS (
    SELECT *, row_number() OVER w AS n, lag(status) OVER w AS prev_status, lag(description) OVER w AS prev_description
    FROM per_day WINDOW w AS (PARTITION BY discipline_id, direction_id ORDER BY day)
)
SELECT discipline_id, direction_id, fetched_at AS update_ts, direction_isu_id,
       CASE WHEN regexp_full_match(code, '[0-9]+') THEN TRY_CAST(code AS BIGINT) END AS discipline_code,
       title, status, description
FROM marked
WHERE n = 1 OR status IS DISTINCT FROM prev_status OR description IS DISTINCT FROM prev_description

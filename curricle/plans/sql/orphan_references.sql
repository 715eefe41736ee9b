-- Discipline ids referenced by plan lists, by-year rows or tools with no usable detail response.
WITH page_ids AS (
    SELECT DISTINCT r.rid, TRY_CAST(json_extract_string(x.e, '$.id') AS BIGINT) AS discipline_id
    FROM (SELECT row_number() OVER () AS rid, body FROM plan_pages
          WHERE json_valid(body) AND json_type(body) = 'OBJECT'
            AND json_type(body, '$.wp_in_academic_plan') = 'ARRAY') r,
         LATERAL (SELECT unnest(CAST(json_extract(r.body, '$.wp_in_academic_plan') AS JSON[])) AS e) x
), refs AS (
    SELECT 'plan_pages' AS source, discipline_id FROM page_ids WHERE discipline_id IS NOT NULL
    UNION ALL
    SELECT 'year_programs', program_id FROM year_programs WHERE program_id IS NOT NULL
    UNION ALL
    SELECT 'tool_pages', TRY_CAST(json_extract_string(body, '$.wp_id') AS BIGINT) FROM tool_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND TRY_CAST(json_extract_string(body, '$.wp_id') AS BIGINT) IS NOT NULL
), known AS (
    SELECT DISTINCT discipline_id FROM discipline_details
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT source, discipline_id, CAST(count(*) AS BIGINT) AS n_refs
FROM refs WHERE discipline_id NOT IN (SELECT discipline_id FROM known)
GROUP BY source, discipline_id

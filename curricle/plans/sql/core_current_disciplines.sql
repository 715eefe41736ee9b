-- Current discipline table: latest usable detail per discipline, status decoded to five codes.
SELECT discipline_id AS wp_id,
       CASE WHEN regexp_full_match(json_extract_string(body, '$.discipline_code'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(body, '$.discipline_code') AS BIGINT) END AS discipline_code,
       json_extract_string(body, '$.title') AS wp_title,
       json_extract_string(body, '$.description') AS wp_description,
       CASE WHEN json_extract_string(body, '$.expertise_status') IN ('AC', 'AR', 'EX', 'RE', 'WK')
            THEN json_extract_string(body, '$.expertise_status') ELSE 'WK' END AS wp_status,
       TRY_CAST(json_extract_string(body, '$.structural_unit.id') AS BIGINT) AS unit_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY discipline_id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM discipline_details
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
) WHERE rn = 1

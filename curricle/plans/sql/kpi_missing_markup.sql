-- Distinct codes of disciplines in current 2023 plans whose latest markup has an empty list.
WITH plans AS ({current_plans}), links AS ({core_plan_discipline_links}), latest AS ({current_latest_disciplines})
SELECT CAST(count(DISTINCT CASE WHEN regexp_full_match(json_extract_string(m.body, '$.discipline_code'), '[0-9]+')
                                THEN TRY_CAST(json_extract_string(m.body, '$.discipline_code') AS BIGINT) END)
            AS BIGINT) AS n_codes
FROM links l JOIN latest m ON l.discipline_id = m.discipline_id
WHERE l.plan_id IN (SELECT plan_id FROM plans WHERE year = 2023)
  AND ((json_type(m.body, '$.prerequisites') = 'ARRAY' AND json_array_length(m.body, '$.prerequisites') = 0)
    OR (json_type(m.body, '$.outcomes') = 'ARRAY' AND json_array_length(m.body, '$.outcomes') = 0))

-- (shared) each discipline's latest usable detail: status 200, object body, greatest fetched_at then body.
SELECT discipline_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY discipline_id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM discipline_details
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
) WHERE rn = 1

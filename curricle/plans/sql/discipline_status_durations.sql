-- Days each discipline spent in each status across directions; open intervals end at the last poll.
WITH iv AS ({discipline_status_intervals}), last AS (SELECT max(fetched_at) AS t FROM plan_pages)
SELECT discipline_id, status,
       sum(epoch_us(coalesce(valid_to, last.t)) - epoch_us(valid_from)) / 86400000000.0 AS days
FROM iv, last GROUP BY discipline_id, status

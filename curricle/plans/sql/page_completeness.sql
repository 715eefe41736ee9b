-- Per paged feed and poll date: reported count against pages, rows, distinct and repeated ids.
WITH rows AS (
    SELECT 'plan_pages' AS source, CAST(fetched_at AS DATE) AS poll_date, page_no, reported_count,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) END AS id
    FROM plan_pages
    UNION ALL
    SELECT 'tool_pages', CAST(fetched_at AS DATE), page_no, reported_count,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) END
    FROM tool_pages
), head AS (
    SELECT source, poll_date, max(reported_count) AS reported, count(DISTINCT page_no) AS pages_seen, count(*) AS n
    FROM rows GROUP BY source, poll_date
), ids AS (
    SELECT source, poll_date, count(*) AS distinct_ids, count(*) FILTER (WHERE k > 1) AS repeated_ids
    FROM (SELECT source, poll_date, id, count(*) AS k FROM rows WHERE id IS NOT NULL GROUP BY ALL)
    GROUP BY source, poll_date
)
SELECT h.source, h.poll_date, CAST(h.reported AS INTEGER) AS reported,
       CAST(CASE WHEN h.reported > 0 THEN ceil(h.reported / 10.0) ELSE 0 END AS INTEGER) AS expected_pages,
       CAST(h.pages_seen AS BIGINT) AS pages_seen, CAST(h.n AS BIGINT) AS rows,
       CAST(coalesce(i.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(i.repeated_ids, 0) AS BIGINT) AS repeated_ids,
       CAST(greatest(h.reported - coalesce(i.distinct_ids, 0), 0) AS BIGINT) AS missing,
       h.pages_seen = CASE WHEN h.reported > 0 THEN ceil(h.reported / 10.0) ELSE 0 END
           AND coalesce(i.distinct_ids, 0) = h.reported AS complete
FROM head h LEFT JOIN ids i ON h.source = i.source AND h.poll_date = i.poll_date

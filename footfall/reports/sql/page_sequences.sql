-- Each session's page views, numbered in order.
SELECT user_pseudo_id, session_id, event_timestamp, ${functions/page} AS page,
       row_number() OVER (session ORDER BY event_timestamp, page) AS view_no,
       count(*) OVER session AS views
FROM curated_events
WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
  AND page_location IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW session AS (PARTITION BY user_pseudo_id, session_id)

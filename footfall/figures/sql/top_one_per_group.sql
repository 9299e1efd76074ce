SELECT DISTINCT ON (user_pseudo_id, session_id) user_pseudo_id, session_id, event_timestamp, page_title
FROM curated_events
WHERE event_name = 'page_view'
ORDER BY event_timestamp, page_title

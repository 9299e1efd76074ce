SELECT event_date, user_pseudo_id, session_id, page_title, page_location
FROM curated_events
WHERE event_name = 'page_view'

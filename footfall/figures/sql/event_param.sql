SELECT page_title, page_location, page_referrer, session_id, engagement_time_msec, ga_session_number
FROM (${plans/flatten_events})

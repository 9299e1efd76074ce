SELECT user_pseudo_id, session_id,
       first(page_location) FILTER (event_name = 'page_view') AS page_location,
       first(page_title) FILTER (event_name = 'page_view') AS page_title,
       min(event_date) AS session_date, count(*) AS total_events,
       coalesce(sum(engagement_time_msec), 0) / 1000 AS engagement_time_sec
FROM curated_events
GROUP BY user_pseudo_id, session_id
HAVING count(*) FILTER (event_name = 'page_view') = 1 AND ${functions/revenue} = 0

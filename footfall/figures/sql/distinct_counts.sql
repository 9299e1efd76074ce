SELECT event_name, count(DISTINCT user_pseudo_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, count(DISTINCT event_date) AS active_days
FROM curated_events
GROUP BY ALL

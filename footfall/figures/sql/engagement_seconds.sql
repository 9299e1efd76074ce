SELECT user_pseudo_id, session_id, engagement_time_sec FROM (${marts/dim_sessions})

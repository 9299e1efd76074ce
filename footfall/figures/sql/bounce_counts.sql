SELECT user_pseudo_id, total_sessions, bounce_sessions FROM (${marts/dim_visitor_profile})

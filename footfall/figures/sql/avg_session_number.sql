SELECT user_pseudo_id, avg_session_number FROM (${marts/dim_visitor_profile})

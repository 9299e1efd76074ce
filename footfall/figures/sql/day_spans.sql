SELECT user_pseudo_id, days_since_first_visit, active_days FROM (${marts/dim_visitor_profile})

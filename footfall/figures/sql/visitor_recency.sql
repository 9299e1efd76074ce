SELECT user_pseudo_id, last_seen_date, days_since_last_visit FROM (${marts/dim_visitor_profile})

SELECT user_pseudo_id, COLUMNS('^acquisition_') FROM (${marts/dim_visitor_profile})

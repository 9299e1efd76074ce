SELECT user_pseudo_id, total_events, total_pageviews FROM (${marts/dim_visitor_profile})

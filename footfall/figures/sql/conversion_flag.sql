SELECT user_pseudo_id, visitor_type, has_converted, is_high_value FROM (${marts/dim_visitor_profile})

SELECT user_pseudo_id, total_revenue_usd, total_engagement_sec FROM (${marts/dim_visitor_profile})

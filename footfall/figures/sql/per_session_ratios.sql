SELECT user_pseudo_id, avg_revenue_per_session, avg_pages_per_session, bounce_rate,
       avg_engagement_sec_per_session
FROM (${marts/dim_visitor_profile})

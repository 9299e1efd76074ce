SELECT event_date, event_name, geo_country, geo_city, device_category, platform,
       traffic_source, traffic_medium, traffic_campaign,
       count(*) AS total_events,
       count(DISTINCT user_pseudo_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions,
       ${functions/revenue}::DOUBLE AS revenue_usd,
       count(DISTINCT transaction_id) FILTER (purchase_revenue_usd > 0) AS transactions,
       coalesce(sum(engagement_time_msec), 0) / 1000 AS total_engagement_sec
FROM curated_events
GROUP BY ALL

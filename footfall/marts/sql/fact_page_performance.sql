SELECT event_date, page_title, page_location, geo_country, device_category, traffic_source,
       count(*) AS pageviews,
       count(DISTINCT user_pseudo_id) AS unique_users,
       count(DISTINCT session_id) AS sessions,
       coalesce(sum(engagement_time_msec), 0) / 1000 AS total_engagement_sec,
       total_engagement_sec / pageviews AS avg_engagement_sec
FROM curated_events
WHERE event_name = 'page_view'
GROUP BY ALL

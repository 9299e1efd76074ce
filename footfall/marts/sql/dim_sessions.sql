SELECT user_pseudo_id, session_id, session_date, total_events, pages_viewed, landing_page,
       geo_country AS country, geo_city AS city, device_category, device_os,
       traffic_source, traffic_medium, traffic_campaign, platform,
       ga_session_number AS session_number, engagement_msec / 1000 AS engagement_time_sec,
       revenue::DOUBLE AS session_revenue_usd, (revenue > 0)::INTEGER AS converted
FROM (
    SELECT user_pseudo_id, session_id,
           max(COLUMNS('^(ga_session_number|platform|geo_.*|device_.*|traffic_.*)$')),
           min(event_date) AS session_date,
           count(*) AS total_events,
           count(DISTINCT page_location) FILTER (event_name = 'page_view') AS pages_viewed,
           max(page_title) FILTER (event_name = 'page_view') AS landing_page,
           coalesce(sum(engagement_time_msec), 0) AS engagement_msec,
           ${functions/revenue} AS revenue
    FROM curated_events
    GROUP BY user_pseudo_id, session_id
)

SELECT user_pseudo_id, user_id,
       dates[1] AS first_seen_date, dates[-1] AS last_seen_date,
       (dates[-1] - dates[1])::INTEGER AS days_active,
       geo_country AS country, geo_region AS region, geo_city AS city,
       device_category AS preferred_device, device_os AS operating_system, device_browser AS browser,
       traffic_source AS acquisition_source, traffic_medium AS acquisition_medium,
       traffic_campaign AS acquisition_campaign, platform,
       revenue::DOUBLE AS total_revenue_usd, orders AS total_transactions
FROM (
    SELECT user_pseudo_id,
           max(COLUMNS('^(user_id|platform|geo_.*|device_.*|traffic_.*)$')),
           list_sort(list_distinct(list(event_date))) AS dates,
           ${functions/revenue} AS revenue,
           count(DISTINCT transaction_id) FILTER (purchase_revenue_usd > 0) AS orders
    FROM curated_events
    GROUP BY user_pseudo_id
)

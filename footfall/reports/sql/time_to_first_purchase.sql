SELECT user_pseudo_id, min(event_timestamp) AS first_event_at, first_purchase_at,
       (epoch_us(first_purchase_at) - epoch_us(first_event_at)) // 1000000 AS seconds_to_purchase,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(DISTINCT traffic_source) AS sources
FROM (
    SELECT *, min(event_timestamp) FILTER (purchase_revenue_usd > 0)
                  OVER (PARTITION BY user_pseudo_id) AS first_purchase_at
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL
)
WHERE event_timestamp <= first_purchase_at
GROUP BY user_pseudo_id, first_purchase_at

SELECT event_date, count(DISTINCT transaction_id) FILTER (purchase_revenue_usd > 0) AS transactions,
       count(DISTINCT page_location) FILTER (event_name = 'page_view') AS pages_viewed
FROM curated_events
GROUP BY ALL

SELECT touch[1] AS acquisition_source, touch[2] AS acquisition_medium,
       touch[3] AS acquisition_campaign, count(*) AS visitors,
       count(*) FILTER (ids > 1) AS returning_visitors,
       count(*) FILTER (best_sale > 0) AS converted_visitors,
       sum(revenue)::DOUBLE AS revenue_usd, avg(revenue) AS revenue_per_visitor
FROM (
    SELECT first([traffic_source, traffic_medium, traffic_campaign]
                 ORDER BY event_date, event_timestamp, traffic_source, traffic_medium,
                          traffic_campaign) AS touch,
           count(DISTINCT session_id) AS ids, max(purchase_revenue_usd) AS best_sale,
           ${functions/revenue} AS revenue
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
)
GROUP BY ALL

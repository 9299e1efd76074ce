SELECT user_pseudo_id, recency_days, transactions, revenue::DOUBLE AS revenue_usd,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS money_score
FROM (
    SELECT user_pseudo_id, count(*) OVER () AS n,
           ((SELECT max(event_date) FROM curated_events)
               - max(event_date) FILTER (purchase_revenue_usd > 0))::INTEGER AS recency_days,
           count(DISTINCT transaction_id) FILTER (purchase_revenue_usd > 0) AS transactions,
           ${functions/revenue} AS revenue
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
    HAVING count(event_date) FILTER (purchase_revenue_usd > 0) > 0
)

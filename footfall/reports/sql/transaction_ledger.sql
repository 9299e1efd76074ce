SELECT transaction_id, count(*) FILTER (sale) AS sale_rows,
       count(DISTINCT user_pseudo_id) FILTER (sale) AS visitors,
       min(event_timestamp) FILTER (sale) AS first_sale_at,
       max(amount)::DOUBLE AS amount_usd, sum(greatest(amount, 0))::DOUBLE AS booked_usd,
       (sum(greatest(amount, 0)) - max(amount))::DOUBLE AS overcount_usd,
       sum(greatest(-amount, 0))::DOUBLE AS refunded_usd
FROM (SELECT *, purchase_revenue_usd > 0 AS sale, purchase_revenue_usd::DECIMAL(24, 6) AS amount
      FROM curated_events)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING sale_rows > 0

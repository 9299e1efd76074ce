SELECT event_date, event_name, sum(copies)::BIGINT AS events, count(*) AS kept,
       sum(copies - 1)::BIGINT AS dropped,
       coalesce(sum((copies - 1) * ecommerce.purchase_revenue_in_usd::DECIMAL(24, 6)), 0)::DOUBLE
           AS dropped_revenue_usd
FROM (SELECT *, count(*) AS copies FROM raw_events GROUP BY ALL)
GROUP BY ALL

SELECT event_date,
       count(*) AS events,
       count(*) FILTER (NOT is_new) AS mart_events,
       count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(*) FILTER (event_name = 'page_view' AND NOT is_new) AS mart_pageviews,
       ${functions/revenue}::DOUBLE AS revenue_usd,
       coalesce(sum(purchase_revenue_usd::DECIMAL(24, 6)) FILTER (NOT is_new), 0)::DOUBLE
           AS mart_revenue_usd,
       bool_or(is_new) AS is_stale
FROM (${plans/events_after_arrival})
GROUP BY event_date

SELECT if(ids = 1, 'New', 'Returning') AS visitor_type, (sales > 0)::SMALLINT AS has_converted,
       (revenue > 0)::SMALLINT AS is_high_value, count(*) AS visitors,
       count(*) / any_value(everyone) AS visitor_share, sum(ids)::BIGINT AS sessions,
       sum(revenue)::DOUBLE AS revenue_usd, avg(days_away) AS avg_days_since_last_visit
FROM (
    SELECT count(DISTINCT session_id) AS ids, count(*) FILTER (purchase_revenue_usd > 0) AS sales,
           ${functions/revenue} AS revenue, count(*) OVER () AS everyone,
           max(max(event_date)) OVER () - max(event_date) AS days_away
    FROM curated_events
    GROUP BY user_pseudo_id
)
GROUP BY ALL

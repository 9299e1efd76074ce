SELECT 'curated' AS table_name, event_date AS row_date, count(*) AS row_count, count(*) AS events,
       ${functions/revenue}::DOUBLE AS revenue_usd
FROM curated_events GROUP BY 2
UNION ALL
SELECT 'dim_users', first_seen_date, count(*), NULL, sum(total_revenue_usd::DECIMAL(24, 6))::DOUBLE
FROM (${marts/dim_users}) GROUP BY 2
UNION ALL
SELECT 'dim_sessions', session_date, count(*), sum(total_events)::BIGINT,
       sum(session_revenue_usd::DECIMAL(24, 6))::DOUBLE
FROM (${marts/dim_sessions}) GROUP BY 2
UNION ALL
SELECT 'fact_daily_events', event_date, count(*), sum(total_events)::BIGINT,
       sum(revenue_usd::DECIMAL(24, 6))::DOUBLE
FROM (${marts/fact_daily_events}) GROUP BY 2
UNION ALL
SELECT 'fact_page_performance', event_date, count(*), sum(pageviews)::BIGINT, NULL
FROM (${marts/fact_page_performance}) GROUP BY 2
UNION ALL
SELECT 'dim_visitor_profile', first_seen_date, count(*), sum(total_events)::BIGINT,
       sum(total_revenue_usd)::DOUBLE
FROM (${marts/dim_visitor_profile})
SEMI JOIN (FROM (${marts/typed_profile_sink}) WHERE is_stored) USING (user_pseudo_id)
GROUP BY 2

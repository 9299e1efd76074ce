WITH profiles AS (
    FROM (${marts/dim_visitor_profile}) AS profile
    JOIN (${marts/typed_profile_sink}) AS admission
      ON profile.user_pseudo_id IS NOT DISTINCT FROM admission.user_pseudo_id
)
SELECT 'dim_users' AS table_name, count(*) AS row_count, 0::BIGINT AS refused_rows,
       NULL::BIGINT AS events,
       coalesce(sum(total_revenue_usd::DECIMAL(24, 6)), 0)::DOUBLE AS revenue_usd
FROM (${marts/dim_users})
UNION ALL
SELECT 'dim_sessions', count(*), 0, coalesce(sum(total_events), 0)::BIGINT,
       coalesce(sum(session_revenue_usd::DECIMAL(24, 6)), 0)::DOUBLE
FROM (${marts/dim_sessions})
UNION ALL
SELECT 'fact_daily_events', count(*), 0, coalesce(sum(total_events), 0)::BIGINT,
       coalesce(sum(revenue_usd::DECIMAL(24, 6)), 0)::DOUBLE
FROM (${marts/fact_daily_events})
UNION ALL
SELECT 'fact_page_performance', count(*), 0, coalesce(sum(pageviews), 0)::BIGINT, NULL
FROM (${marts/fact_page_performance})
UNION ALL
SELECT 'dim_visitor_profile', count(*) FILTER (is_stored), count(*) FILTER (NOT is_stored),
       coalesce(sum(total_events) FILTER (is_stored), 0)::BIGINT,
       coalesce(sum(total_revenue_usd) FILTER (is_stored), 0)::DOUBLE
FROM profiles

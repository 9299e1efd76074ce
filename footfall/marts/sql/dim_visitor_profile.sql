WITH totals AS (
    SELECT user_pseudo_id AS visitor,
           list_sort(list_distinct(list(event_date))) AS dates,
           count(*) AS events,
           count(*) FILTER (event_name = 'page_view') AS views,
           count(*) FILTER (purchase_revenue_usd > 0) AS sales,
           count(DISTINCT session_id) AS sessions,
           count(DISTINCT page_location) FILTER (event_name = 'page_view') AS urls,
           count(DISTINCT transaction_id) FILTER (purchase_revenue_usd > 0) AS orders,
           (${functions/revenue} * 1000000)::HUGEINT AS micro_usd,
           coalesce(sum(engagement_time_msec), 0) AS msec,
           sum(ga_session_number) AS number_sum,
           nullif(count(ga_session_number), 0) AS numbered,
           first([traffic_source, traffic_medium, traffic_campaign]
                 ORDER BY event_date, event_timestamp, traffic_source, traffic_medium,
                          traffic_campaign) AS touch
    FROM curated_events
    GROUP BY user_pseudo_id
),
observed AS (
    SELECT user_pseudo_id AS visitor, attribute, val, count(*) AS times
    FROM curated_events UNPIVOT INCLUDE NULLS (val FOR attribute IN (
        page_title, device_category, platform, geo_country, geo_city, device_browser, device_os))
    WHERE attribute <> 'page_title' OR event_name = 'page_view'
    GROUP BY ALL
),
modes AS (SELECT visitor, attribute, first(val ORDER BY times DESC, val) AS val FROM observed GROUP BY ALL),
visitors AS (
    SELECT *, nullif(sessions, 0) AS n,
           (SELECT map(list(attribute), list(val)) FROM modes
            WHERE modes.visitor IS NOT DISTINCT FROM totals.visitor) AS usual,
           (SELECT count(*) FROM (${reports/bounced_sessions})
            WHERE user_pseudo_id IS NOT DISTINCT FROM totals.visitor) AS bounces
    FROM totals
)
-- Quotients are cut to one more decimal than is kept by integer division, so rounding is exact.
SELECT visitor AS user_pseudo_id, dates[1] AS first_seen_date, dates[-1] AS last_seen_date,
       sessions::INTEGER AS total_sessions, events::INTEGER AS total_events,
       (dates[-1] - dates[1])::INTEGER AS days_since_first_visit,
       (max(dates[-1]) OVER () - dates[-1])::INTEGER AS days_since_last_visit,
       len(dates)::INTEGER AS active_days,
       if(sessions = 1, 'New', 'Returning') AS visitor_type,
       (sales > 0)::SMALLINT AS has_converted, (micro_usd > 0)::SMALLINT AS is_high_value,
       (micro_usd // 1000 * 0.001)::DECIMAL(12, 2) AS total_revenue_usd,
       orders::INTEGER AS total_transactions,
       (micro_usd // (1000 * n) * 0.001)::DECIMAL(10, 2) AS avg_revenue_per_session,
       views::INTEGER AS total_pageviews, urls::INTEGER AS unique_pages_visited,
       usual['page_title'] AS most_visited_page_title,
       (views * 1000 // n * 0.001)::DECIMAL(10, 2) AS avg_pages_per_session,
       bounces::INTEGER AS bounce_sessions,
       (bounces * 100000 // n * 0.00001)::DECIMAL(8, 4) AS bounce_rate,
       (msec * 0.001)::DECIMAL(14, 2) AS total_engagement_sec,
       (msec // n * 0.001)::DECIMAL(10, 2) AS avg_engagement_sec_per_session,
       (number_sum * 1000 // numbered * 0.001)::DECIMAL(8, 2) AS avg_session_number,
       usual['device_category'] AS preferred_device, usual['platform'] AS preferred_platform,
       touch[1] AS acquisition_source, touch[2] AS acquisition_medium,
       touch[3] AS acquisition_campaign,
       usual['geo_country'] AS country, usual['geo_city'] AS city,
       usual['device_browser'] AS browser, usual['device_os'] AS operating_system
FROM visitors

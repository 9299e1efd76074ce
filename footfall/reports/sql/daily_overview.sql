WITH dated AS (
    SELECT *, min(event_date) OVER (PARTITION BY user_pseudo_id) AS first_date
    FROM curated_events WHERE event_date IS NOT NULL
),
days AS (
    SELECT event_date, count(*) AS events, count(*) FILTER (event_name = 'page_view') AS pageviews,
           count(DISTINCT user_pseudo_id) AS visitors,
           count(DISTINCT user_pseudo_id) FILTER (event_date = first_date) AS new_visitors,
           ${functions/revenue}::DOUBLE AS revenue_usd
    FROM dated GROUP BY event_date
),
begun AS (
    SELECT min(event_date) AS day, count(*) FILTER (event_name = 'page_view') AS views,
           ${functions/revenue} AS revenue
    FROM dated WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_pseudo_id, session_id
),
outcomes AS (
    SELECT days.*, count(day) AS sessions, count(*) FILTER (views = 1 AND revenue = 0) AS bounces,
           count(*) FILTER (revenue > 0) AS conversions
    FROM days LEFT JOIN begun ON day = event_date
    GROUP BY ALL
)
SELECT *, bounces / nullif(sessions, 0) AS bounce_rate,
       conversions / nullif(sessions, 0) AS conversion_rate,
       (SELECT visitors FROM days WHERE event_date = outcomes.event_date - 7) AS visitors_week_before
FROM outcomes

WITH merged AS (${plans/events_after_arrival}),
profiles AS (
    SELECT -1 AS side, * FROM (${marts/dim_visitor_profile})
    UNION ALL
    SELECT 1, * FROM (WITH curated_events AS (FROM merged) FROM (${marts/dim_visitor_profile}))
),
cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (side, days_since_last_visit))::VARCHAR FROM profiles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (user_pseudo_id))))
),
differences AS (
    SELECT user_pseudo_id, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS names
    FROM (FROM cells GROUP BY ALL HAVING count(*) = 1)
    GROUP BY user_pseudo_id
)
SELECT profiles.user_pseudo_id,
       CASE WHEN count(*) = 1 THEN 'added' ELSE 'changed' END AS change_type,
       CASE WHEN count(*) = 2 THEN any_value(names) END AS changed_columns,
       sum(side * total_events)::BIGINT AS events_added,
       sum(side * total_revenue_usd)::DECIMAL(13, 2) AS revenue_added_usd
FROM profiles
JOIN differences ON profiles.user_pseudo_id IS NOT DISTINCT FROM differences.user_pseudo_id
GROUP BY profiles.user_pseudo_id

WITH marts AS (
    SELECT 'users' AS mart, * FROM (${marts/dim_users})
    UNION ALL BY NAME
    SELECT 'profile' AS mart, * FROM (${marts/dim_visitor_profile})
),
pairs AS (
    SELECT user_pseudo_id, column_name, 1 AS pair,
           max(val) FILTER (mart = 'users') AS in_users, max(val) FILTER (mart = 'profile') AS in_profile
    FROM (SELECT COLUMNS(*)::VARCHAR FROM marts)
    UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(* EXCLUDE (mart, user_pseudo_id))))
    GROUP BY user_pseudo_id, column_name
)
SELECT column_name, count(pair) AS visitors,
       count(*) FILTER (in_users IS DISTINCT FROM in_profile) AS differing,
       count(in_users) FILTER (in_profile IS NULL) AS null_in_profile_only,
       differing / nullif(visitors, 0) AS differing_share
FROM unnest(['country', 'city', 'preferred_device', 'operating_system', 'browser',
             'acquisition_source', 'acquisition_medium', 'acquisition_campaign']) AS shared(column_name)
LEFT JOIN pairs USING (column_name)
GROUP BY column_name

WITH merged AS (${plans/events_after_arrival}),
changes AS (
    SELECT user_pseudo_id, session_id,
           CASE WHEN bool_and(is_new) THEN 'inserted'
                WHEN bool_or(is_new) THEN 'updated'
                ELSE 'kept' END AS change_type
    FROM merged
    GROUP BY ALL
)
SELECT mart.*, change_type
FROM (WITH curated_events AS (FROM merged) FROM (${marts/dim_sessions})) AS mart
JOIN changes ON mart.user_pseudo_id IS NOT DISTINCT FROM changes.user_pseudo_id
            AND mart.session_id IS NOT DISTINCT FROM changes.session_id

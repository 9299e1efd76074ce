WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM curated_events
)
SELECT day AS event_date,
       count(DISTINCT user_pseudo_id) FILTER (active.event_date = day) AS active_1d,
       count(DISTINCT user_pseudo_id) FILTER (active.event_date > day - 7) AS active_7d,
       count(DISTINCT user_pseudo_id) AS active_28d,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar
LEFT JOIN (SELECT DISTINCT user_pseudo_id, event_date FROM curated_events WHERE is_active_user) AS active
       ON active.event_date BETWEEN day - 27 AND day
GROUP BY day

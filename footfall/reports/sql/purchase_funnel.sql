WITH RECURSIVE steps(step, event_name) AS (
    VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'begin_checkout'), (4, 'purchase')
),
timed AS (
    SELECT session_id || ':' || user_pseudo_id AS session, event_timestamp, step,
           max(device_category) OVER (PARTITION BY user_pseudo_id, session_id) AS device
    FROM curated_events LEFT JOIN steps USING (event_name)
    WHERE session IS NOT NULL AND event_timestamp IS NOT NULL
),
reached AS (
    FROM timed WHERE step = 1
    UNION
    SELECT timed.* FROM timed JOIN reached
        ON timed.session = reached.session AND timed.step = reached.step + 1
       AND timed.event_timestamp >= reached.event_timestamp
),
counted AS (
    SELECT device_category, step, event_name,
           (SELECT count(DISTINCT session) FROM reached
            WHERE reached.step = grid.step AND device IS NOT DISTINCT FROM device_category) AS sessions
    FROM (SELECT DISTINCT device AS device_category, unnest([1, 2, 3, 4]) AS step FROM timed) AS grid
    JOIN steps USING (step)
)
SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY device_category ORDER BY step), 0)
              AS share_of_previous
FROM counted

WITH daily AS (
    SELECT traffic_medium AS medium, event_date AS day, count(*) AS n
    FROM curated_events WHERE event_date IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT medium AS traffic_medium,
           unnest((SELECT generate_series(min(day) + 28, max(day), INTERVAL 1 DAY) FROM daily))::DATE
               AS event_date
    FROM (SELECT DISTINCT medium FROM daily)
)
SELECT traffic_medium, event_date,
       max(coalesce(n, 0)) FILTER (back = 0) AS events,
       median(coalesce(n, 0)) FILTER (back > 0) AS expected,
       CASE WHEN events > 2 * expected THEN 'high' WHEN events < expected / 2 THEN 'low'
            ELSE 'usual' END AS verdict
FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS back FROM grid)
LEFT JOIN daily ON medium IS NOT DISTINCT FROM traffic_medium AND day = event_date - back
GROUP BY traffic_medium, event_date

WITH timed AS (FROM (${operators/sessions}) WHERE started_at IS NOT NULL),
starts AS (
    SELECT started_at,
           (SELECT count(*) FROM timed WHERE one.started_at BETWEEN started_at AND ended_at) AS open
    FROM timed AS one
)
SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS hour_start, count(*) AS sessions_started,
       max(open) AS peak_open, first(started_at ORDER BY open DESC, started_at) AS peak_at
FROM starts
GROUP BY ALL

WITH silences AS (
    SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp))
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS silence
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT user_pseudo_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS events, count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(DISTINCT session_id) AS given_sessions,
       count(*) - count(session_id) AS events_without_session,
       ${functions/revenue}::DOUBLE AS revenue_usd
FROM (
    SELECT *, count(*) FILTER (silence > 1800000000)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit
    FROM silences
)
GROUP BY user_pseudo_id, visit

WITH bursts AS (
    SELECT user_pseudo_id, event_timestamp,
           count(*) OVER (PARTITION BY user_pseudo_id ORDER BY epoch_us(event_timestamp)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS views
    FROM curated_events
    WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT user_pseudo_id, max(views) AS peak_pageviews,
       first(event_timestamp ORDER BY views DESC, event_timestamp) AS peak_start, total_events,
       total_events / (SELECT count(*) FROM curated_events) AS event_share
FROM bursts
JOIN (SELECT user_pseudo_id, count(*) AS total_events FROM curated_events GROUP BY ALL)
     USING (user_pseudo_id)
WHERE views >= 30
GROUP BY user_pseudo_id, total_events

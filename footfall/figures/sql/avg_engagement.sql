SELECT page_title, avg(coalesce(engagement_time_msec, 0)) / 1000 AS avg_engagement_sec
FROM curated_events
WHERE event_name = 'page_view'
GROUP BY ALL

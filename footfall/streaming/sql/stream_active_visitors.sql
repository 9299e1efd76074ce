SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(back) AS window_start,
       window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS events,
       count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT *, unnest(range(0, 30, 5)) AS back FROM curated_events)
WHERE event_timestamp IS NOT NULL
GROUP BY window_start

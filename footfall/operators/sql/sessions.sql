-- One row per non-null visitor and session id.
SELECT user_pseudo_id, session_id,
       count(*) AS events,
       count(*) FILTER (event_name = 'page_view') AS pageviews,
       ${functions/revenue} AS revenue,
       coalesce(sum(engagement_time_msec), 0) / 1000 AS engagement_sec,
       min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       max(traffic_source) AS traffic_source, max(traffic_medium) AS traffic_medium,
       max(traffic_campaign) AS traffic_campaign, max(platform) AS platform,
       max(device_category) AS device_category, max(device_os) AS device_os,
       max(device_browser) AS device_browser,
       pageviews = 1 AND revenue = 0 AS bounced,
       revenue > 0 AS converted
FROM curated_events
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_pseudo_id, session_id

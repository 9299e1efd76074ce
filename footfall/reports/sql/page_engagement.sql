SELECT page,
       first(page_title ORDER BY title_rows DESC, page_title) FILTER (page_title IS NOT NULL) AS title,
       count(*) FILTER (event_name = 'page_view') AS pageviews,
       count(*) FILTER (event_name = 'scroll') AS scrolls,
       count(DISTINCT user_pseudo_id) AS visitors,
       coalesce(sum(engagement_time_msec), 0) / 1000 AS engagement_sec,
       coalesce(sum(engagement_time_msec) FILTER (event_name = 'page_view'), 0) / 1000
           AS pageview_engagement_sec,
       engagement_sec / nullif(pageviews, 0) AS engagement_sec_per_view
FROM (
    SELECT *, ${functions/page} AS page, count(*) OVER (PARTITION BY page, page_title) AS title_rows
    FROM curated_events
    WHERE page_location IS NOT NULL
)
GROUP BY page

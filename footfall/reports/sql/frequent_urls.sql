SELECT page_location, count(*) AS approx_pageviews,
       (sum(count(*)) OVER ())::BIGINT AS total_pageviews
FROM curated_events
WHERE event_name = 'page_view' AND page_location IS NOT NULL
GROUP BY page_location
QUALIFY approx_pageviews * 500 >= total_pageviews

SELECT week_start, geo_country,
       (row_number() OVER (market ORDER BY pageviews DESC, page))::INTEGER AS rank_no,
       page, pageviews, visitors, pageviews / sum(pageviews) OVER market AS view_share
FROM (
    SELECT date_trunc('week', event_date)::DATE AS week_start, geo_country, ${functions/page} AS page,
           count(*) AS pageviews, count(DISTINCT user_pseudo_id) AS visitors
    FROM curated_events
    WHERE event_name = 'page_view' AND event_date IS NOT NULL AND page_location IS NOT NULL
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY week_start, geo_country)
QUALIFY rank_no <= 10

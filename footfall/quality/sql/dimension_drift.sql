WITH observed AS (
    SELECT date_trunc('week', event_date)::DATE AS week, attribute, val
    FROM curated_events UNPIVOT INCLUDE NULLS (val FOR attribute IN (
        event_name, platform, device_category, device_os, device_browser, geo_country, geo_city,
        traffic_source, traffic_medium, traffic_campaign))
    WHERE event_date IS NOT NULL
),
counts AS (
    SELECT week + shift AS week_start, attribute, val,
           count(*) FILTER (shift = 0) AS this_week, count(*) FILTER (shift = 7) AS week_before
    FROM (SELECT *, unnest([0, 7]) AS shift FROM observed)
    GROUP BY ALL
),
gains AS (
    SELECT *, sum(this_week) OVER mix AS size, sum(week_before) OVER mix AS size_before,
           this_week * size_before - week_before * size AS gain
    FROM counts
    WINDOW mix AS (PARTITION BY week_start, attribute)
)
SELECT week_start, attribute, size::BIGINT AS events, size_before::BIGINT AS events_before,
       sum(abs(this_week / size - week_before / size_before)) / 2 AS drift,
       first(val ORDER BY gain DESC, val) AS top_gainer,
       max(gain / size / size_before) AS top_gain
FROM gains
WHERE size > 0 AND size_before > 0
GROUP BY ALL

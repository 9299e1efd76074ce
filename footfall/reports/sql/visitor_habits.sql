SELECT user_pseudo_id, attribute, first(val ORDER BY times DESC, val) AS top_value,
       max(times) AS top_events, max(times) / sum(times) AS top_share, count(*) AS distinct_values
FROM (
    SELECT user_pseudo_id, attribute, val, count(*) AS times
    FROM curated_events UNPIVOT INCLUDE NULLS (val FOR attribute IN (
        device_category, platform, geo_country, geo_city, device_browser, device_os, device_language))
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

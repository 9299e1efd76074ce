SELECT grouping(platform, device_category, device_os, device_browser)::INTEGER AS rolled_up,
       platform, device_category, device_os, device_browser, count(*) AS sessions,
       count(*) FILTER (bounced) AS bounces, count(*) FILTER (converted) AS conversions,
       count(DISTINCT user_pseudo_id) AS visitors
FROM (${operators/sessions})
GROUP BY CUBE (platform, device_category, device_os, device_browser)
HAVING count(*) > 0

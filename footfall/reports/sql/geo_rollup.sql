SELECT (4 - bit_count(grouping(geo_continent, geo_country, geo_region, geo_city)))::INTEGER
           AS geo_level,
       geo_continent, geo_country, geo_region, geo_city,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT session_id || ':' || user_pseudo_id) AS sessions,
       ${functions/revenue}::DOUBLE AS revenue_usd
FROM curated_events
GROUP BY ROLLUP (geo_continent, geo_country, geo_region, geo_city)
HAVING count(*) > 0

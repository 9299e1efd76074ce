SELECT traffic_source, traffic_medium, traffic_campaign, count(*) AS sessions,
       count(*) FILTER (bounced) AS bounces, count(*) FILTER (converted) AS conversions,
       count(DISTINCT user_pseudo_id) AS visitors, sum(revenue)::DOUBLE AS revenue_usd,
       avg(bounced::INTEGER) AS bounce_rate, avg(converted::INTEGER) AS conversion_rate,
       avg(revenue) AS revenue_per_session, avg(engagement_sec) AS avg_engagement_sec
FROM (${operators/sessions})
GROUP BY ALL

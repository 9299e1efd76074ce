WITH timed AS (FROM curated_events WHERE event_timestamp IS NOT NULL),
visits AS (FROM (WITH curated_events AS (FROM timed) FROM (${operators/sessions})))
SELECT traffic_source, traffic_medium, sum(1 / n) AS conversions, sum(revenue::DOUBLE / n) AS revenue_usd
FROM (
    SELECT touch.traffic_source, touch.traffic_medium, won.revenue,
           count(*) OVER (PARTITION BY won.user_pseudo_id, won.session_id) AS n
    FROM visits AS won
    JOIN visits AS touch
      ON touch.user_pseudo_id = won.user_pseudo_id
     AND touch.started_at BETWEEN won.started_at - INTERVAL 720 HOUR AND won.started_at
    WHERE won.converted
)
GROUP BY ALL

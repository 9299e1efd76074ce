SELECT touch.*, count(*) AS sale_rows, ${functions/revenue}::DOUBLE AS revenue_usd
FROM (FROM curated_events WHERE purchase_revenue_usd > 0) AS sale
LEFT JOIN LATERAL (
    SELECT traffic_source, traffic_medium, traffic_campaign
    FROM curated_events
    WHERE user_pseudo_id = sale.user_pseudo_id AND traffic_source <> '(direct)'
      AND event_timestamp BETWEEN sale.event_timestamp - INTERVAL 720 HOUR AND sale.event_timestamp
    ORDER BY event_timestamp DESC, traffic_source, traffic_medium, traffic_campaign
    LIMIT 1
) AS touch ON true
GROUP BY ALL

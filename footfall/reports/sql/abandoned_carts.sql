SELECT user_pseudo_id, session_id, last_add_at,
       (SELECT min(event_timestamp) FROM curated_events
        WHERE user_pseudo_id = cart.user_pseudo_id AND purchase_revenue_usd > 0
          AND event_timestamp >= last_add_at) AS next_purchase_at,
       additions, cart_value_usd,
       (SELECT max(event_timestamp) FROM curated_events) < last_add_at + INTERVAL 24 HOUR AS still_open
FROM (
    SELECT user_pseudo_id, session_id, max(event_timestamp) AS last_add_at, count(*) AS additions,
           coalesce(sum(event_value_in_usd::DECIMAL(24, 6)), 0)::DOUBLE AS cart_value_usd
    FROM curated_events
    WHERE event_name = 'add_to_cart' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
      AND event_timestamp IS NOT NULL
    GROUP BY ALL
) AS cart
WHERE next_purchase_at IS NULL OR next_purchase_at > last_add_at + INTERVAL 24 HOUR

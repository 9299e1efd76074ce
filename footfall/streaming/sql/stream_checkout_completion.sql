SELECT checkout.user_pseudo_id, checkout.session_id, checkout.event_timestamp AS checkout_at,
       min(purchase.event_timestamp) AS purchased_at,
       count(purchase.event_timestamp) > 0 AS completed
FROM curated_events AS checkout
LEFT JOIN (FROM curated_events WHERE event_name = 'purchase') AS purchase
  ON purchase.user_pseudo_id = checkout.user_pseudo_id AND purchase.session_id = checkout.session_id
 AND purchase.event_timestamp BETWEEN checkout.event_timestamp
                                  AND checkout.event_timestamp + INTERVAL 1800 SECOND
WHERE checkout.event_name = 'begin_checkout' AND checkout.user_pseudo_id IS NOT NULL
  AND checkout.session_id IS NOT NULL AND checkout.event_timestamp IS NOT NULL
GROUP BY ALL

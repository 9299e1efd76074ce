WITH contacts AS (
    SELECT ${functions/page} AS page, user_pseudo_id, session_id,
           bool_or(event_name = 'view_item') AS viewed,
           bool_or(event_name = 'add_to_cart') AS added,
           sum(event_value_in_usd::DECIMAL(24, 6)) FILTER (event_name = 'add_to_cart') AS value
    FROM curated_events
    WHERE event_name IN ('view_item', 'add_to_cart') AND page_location IS NOT NULL
    GROUP BY ALL
)
SELECT page, count(*) AS sessions,
       count(*) FILTER (viewed) AS viewing_sessions,
       count(*) FILTER (added) AS adding_sessions,
       count(*) FILTER (added AND converted) AS converting_sessions,
       coalesce(sum(value), 0)::DOUBLE AS cart_value_usd,
       adding_sessions / count(*) AS add_rate,
       converting_sessions / nullif(adding_sessions, 0) AS cart_conversion_rate
FROM contacts
JOIN (${operators/sessions}) USING (user_pseudo_id, session_id)
GROUP BY page

WITH dated AS (FROM curated_events WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL),
standing AS (
    SELECT user_pseudo_id, day AS valid_from,
           if(count(DISTINCT session_id) = 1, 'New', 'Returning') AS visitor_type,
           (count(*) FILTER (purchase_revenue_usd > 0) > 0)::SMALLINT AS has_converted,
           (${functions/revenue} > 0)::SMALLINT AS is_high_value
    FROM (SELECT DISTINCT user_pseudo_id, event_date AS day FROM dated)
    JOIN dated USING (user_pseudo_id)
    WHERE event_date <= day
    GROUP BY ALL
),
changes AS (
    FROM standing
    QUALIFY concat(visitor_type, has_converted, is_high_value) IS DISTINCT FROM
            lag(concat(visitor_type, has_converted, is_high_value))
                OVER (PARTITION BY user_pseudo_id ORDER BY valid_from)
)
SELECT user_pseudo_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_pseudo_id ORDER BY valid_from) AS valid_until,
       visitor_type, has_converted, is_high_value
FROM changes

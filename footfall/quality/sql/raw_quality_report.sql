SELECT day AS event_date, count(*) AS events,
       count(*) FILTER (user_pseudo_id IS NULL OR user_pseudo_id = '') AS no_visitor,
       count(*) FILTER (event_timestamp IS NULL) AS no_timestamp,
       count(*) FILTER (event_params IS NULL OR len(event_params) = 0) AS no_params,
       count(*) FILTER (len(keys) > len(list_distinct(keys))) AS repeated_key,
       count(*) FILTER (own_key IS NULL) AS no_session,
       count(*) FILTER (own_key IS NULL AND other_key IS NOT NULL) AS session_under_other_key,
       count(*) FILTER (ecommerce.purchase_revenue_in_usd < 0) AS negative_revenue,
       count(*) FILTER (ecommerce.purchase_revenue_in_usd > 0 AND ecommerce.transaction_id IS NULL)
           AS revenue_without_transaction
FROM (
    SELECT *, ${functions/event_date} AS day,
           [p.key FOR p IN event_params IF p.key IS NOT NULL] AS keys,
           [p.value.int_value FOR p IN event_params IF p.key = 'session_id'][1] AS own_key,
           [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS other_key
    FROM raw_events
)
GROUP BY day

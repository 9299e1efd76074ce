WITH rows AS (
    SELECT event_name, user_pseudo_id,
           [p.value.int_value FOR p IN event_params IF p.key = 'session_id'][1]
               || ':' || user_pseudo_id AS session,
           [p.value.string_value FOR p IN event_params IF p.key = 'search_term'][1] AS typed,
           ecommerce.purchase_revenue_in_usd::DECIMAL(24, 6) AS amount
    FROM raw_events
)
SELECT lower(regexp_replace(trim(typed, ' '), ' +', ' ', 'g')) AS term, count(*) AS searches,
       count(DISTINCT user_pseudo_id) AS visitors, count(DISTINCT session) AS sessions,
       count(DISTINCT session) FILTER (revenue > 0) AS conversions
FROM (SELECT *, sum(amount) OVER (PARTITION BY session) AS revenue FROM rows)
WHERE event_name = 'view_search_results' AND term <> ''
GROUP BY term

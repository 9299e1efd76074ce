WITH merged AS (${plans/events_after_arrival})
SELECT mart.*,
       EXISTS (FROM merged WHERE is_new AND event_date IS NOT DISTINCT FROM mart.event_date)
           AS refreshed
FROM (WITH curated_events AS (FROM merged) FROM (${marts/fact_daily_events})) AS mart

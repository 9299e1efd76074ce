WITH merged AS (${plans/events_after_arrival})
FROM (WITH curated_events AS (FROM merged) FROM (${plans/refresh_marts}))

SELECT event_date, count(*) AS events,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM curated_events
GROUP BY event_date

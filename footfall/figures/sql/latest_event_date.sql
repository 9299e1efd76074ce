SELECT max(event_date) AS latest_event_date FROM curated_events

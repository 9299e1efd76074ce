SELECT * FROM curated_events

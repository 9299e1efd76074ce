SELECT event_date, event_name, count(*) AS total_events FROM curated_events GROUP BY ALL

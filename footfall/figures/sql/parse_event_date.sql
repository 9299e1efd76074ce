SELECT event_date AS date_text, count(*) AS events, ${functions/event_date} AS event_date
FROM raw_events
GROUP BY date_text

SELECT platform, stream_id, count(*) AS events, coalesce(sum(len(event_params)), 0)::BIGINT AS params,
       min(event_timestamp) AS first_micros, max(event_timestamp) AS last_micros
FROM raw_events
GROUP BY ALL

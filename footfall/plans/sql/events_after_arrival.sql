SELECT * REPLACE (event_timestamp::TIMESTAMP AS event_timestamp), false AS is_new FROM curated_events
UNION ALL
SELECT *, true FROM (${plans/new_events})

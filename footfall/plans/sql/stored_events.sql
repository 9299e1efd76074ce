SELECT * REPLACE (event_timestamp::TIMESTAMP AS event_timestamp,
                  user_first_touch_timestamp::TIMESTAMP AS user_first_touch_timestamp)
FROM curated_events

SELECT event_timestamp AS event_timestamp_micros,
       user_first_touch_timestamp AS user_first_touch_timestamp_micros,
       make_timestamp(COLUMNS('_timestamp$') // 1000000 * 1000000)
FROM raw_events

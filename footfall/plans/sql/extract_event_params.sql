SELECT user_pseudo_id, event_name, event_timestamp,
       [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS ga_session_id,
       [p.value.int_value FOR p IN event_params IF p.key = 'percent_scrolled'][1]
           AS percent_scrolled,
       [p.value.int_value FOR p IN event_params IF p.key = 'entrances'][1] AS entrances,
       [p.value.string_value FOR p IN event_params IF p.key = 'search_term'][1] AS search_term,
       [p.value.string_value FOR p IN event_params IF p.key = 'session_engaged'][1]
           AS session_engaged
FROM raw_events

WITH numbered AS (
    SELECT event_name, event_params, row_number() OVER () AS event_no,
           count(*) OVER (PARTITION BY event_name) AS of_that_name
    FROM raw_events
)
SELECT event_name, entry.key AS param_key, count(*) AS entries,
       count(DISTINCT event_no) AS events,
       count(DISTINCT event_no) / any_value(of_that_name) AS coverage,
       count(entry.value.string_value) AS string_values, count(entry.value.int_value) AS int_values,
       count(DISTINCT entry.value.string_value) AS distinct_strings,
       min(entry.value.int_value) AS min_int, max(entry.value.int_value) AS max_int
FROM (SELECT *, unnest(event_params) AS entry FROM numbered)
WHERE entry.key IS NOT NULL
GROUP BY ALL

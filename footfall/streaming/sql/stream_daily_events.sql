SELECT event_date, event_name, platform, count(*) AS total_events,
       ${functions/revenue}::DOUBLE AS revenue_usd,
       coalesce(sum(engagement_time_msec), 0) / 1000 AS total_engagement_sec
FROM (${plans/flatten_events})
GROUP BY ALL

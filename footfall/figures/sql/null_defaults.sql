SELECT user_pseudo_id, ${functions/revenue}::DOUBLE AS revenue_usd,
       coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec
FROM curated_events
GROUP BY ALL

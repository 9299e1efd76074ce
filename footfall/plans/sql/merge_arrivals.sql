WITH stored AS (
    SELECT * REPLACE (event_timestamp::TIMESTAMP AS event_timestamp,
                      user_first_touch_timestamp::TIMESTAMP AS user_first_touch_timestamp)
    FROM curated_events
),
offered AS (FROM (${plans/new_events})),
labelled AS (
    SELECT 'before' AS kind, * FROM stored
    UNION ALL SELECT 'offered', * FROM offered
    UNION ALL SELECT 'inserted', * FROM (FROM offered EXCEPT FROM stored)
)
SELECT event_date,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'offered') AS offered,
       count(*) FILTER (kind = 'inserted') AS inserted,
       count(*) FILTER (kind <> 'offered') AS rows_after,
       coalesce(sum(purchase_revenue_usd::DECIMAL(24, 6)) FILTER (kind <> 'offered'), 0)::DOUBLE
           AS revenue_after_usd
FROM labelled
GROUP BY event_date

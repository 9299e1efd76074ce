WITH visitors AS (
    SELECT first(traffic_medium ORDER BY event_date, event_timestamp, traffic_source,
                                         traffic_medium) AS acquisition_medium,
           list_sort(list_distinct(list(event_date))) AS dates
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY user_pseudo_id
),
waits AS (
    SELECT acquisition_medium, len(dates) > 1 AS is_back,
           coalesce(dates[2], max(dates[-1]) OVER ()) - dates[1] AS days
    FROM visitors
),
steps AS (
    SELECT acquisition_medium, days::INTEGER AS days,
           (SELECT count(*) FROM waits AS other
            WHERE other.acquisition_medium IS NOT DISTINCT FROM comebacks.acquisition_medium
              AND other.days >= comebacks.days) AS at_risk,
           returned
    FROM (SELECT acquisition_medium, days, count(*) AS returned FROM waits WHERE is_back
          GROUP BY ALL) AS comebacks
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (PARTITION BY acquisition_medium ORDER BY days)
              AS share_returned
FROM steps

WITH used AS (
    SELECT *, date_trunc('week', event_date)::DATE AS week,
           date_trunc('week', min(event_date) OVER (PARTITION BY user_pseudo_id))::DATE AS cohort
    FROM curated_events WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
),
grid AS (
    SELECT cohort_week, cohort_size,
           unnest(generate_series(0, ((SELECT max(week) FROM used) - cohort_week) // 7))::INTEGER
               AS week_number
    FROM (SELECT cohort AS cohort_week, count(DISTINCT user_pseudo_id) AS cohort_size
          FROM used GROUP BY cohort)
)
SELECT cohort_week, week_number, cohort_size, count(DISTINCT user_pseudo_id) AS active_visitors,
       active_visitors / cohort_size AS retention, ${functions/revenue}::DOUBLE AS revenue_usd,
       (sum(${functions/revenue}) OVER (PARTITION BY cohort_week ORDER BY week_number))::DOUBLE
           / cohort_size AS cumulative_revenue_per_visitor
FROM grid LEFT JOIN used ON cohort = cohort_week AND week = cohort_week + 7 * week_number
GROUP BY cohort_week, week_number, cohort_size

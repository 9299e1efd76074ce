WITH latest_answers AS (
    FROM consent_changes
    WHERE analytics_storage IN ('Yes', 'No')
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id ORDER BY changed_at DESC, analytics_storage) = 1
),
remaining AS (
    FROM curated_events
    ANTI JOIN (FROM latest_answers WHERE analytics_storage = 'No') USING (user_pseudo_id)
)
SELECT earlier.table_name, earlier.row_date, earlier.row_count AS rows_before,
       coalesce(later.row_count, 0) AS rows_after,
       coalesce(later.events, earlier.events * 0) AS events,
       coalesce(later.revenue_usd, earlier.revenue_usd * 0) AS revenue_usd
FROM (${plans/totals_by_date}) AS earlier
LEFT JOIN (WITH curated_events AS (FROM remaining) FROM (${plans/totals_by_date})) AS later
  ON earlier.table_name = later.table_name AND earlier.row_date IS NOT DISTINCT FROM later.row_date

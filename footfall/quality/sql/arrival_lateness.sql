SELECT *, CASE WHEN days_late IS NOT NULL
               THEN sum(events) OVER (ORDER BY days_late)
                    / sum(events) FILTER (days_late IS NOT NULL) OVER () END AS share_arrived
FROM (
    SELECT ((arrived_at AT TIME ZONE 'UTC')::DATE - ${functions/event_date})::INTEGER AS days_late,
           count(*) AS events, count(DISTINCT file_path) AS files,
           coalesce(sum(ecommerce.purchase_revenue_in_usd::DECIMAL(24, 6)), 0)::DOUBLE AS revenue_usd
    FROM raw_arrivals
    WHERE ends_with(file_path, '.parquet')
    GROUP BY ALL
)

WITH answers AS (
    SELECT geo.country AS geo_country, user_pseudo_id,
           privacy_info.analytics_storage AS consent,
           ecommerce.purchase_revenue_in_usd::DECIMAL(24, 6) AS amount
    FROM raw_arrivals
    WHERE ends_with(file_path, '.parquet')
)
SELECT geo_country, count(*) AS events,
       count(*) FILTER (consent = 'Yes') AS granted_events,
       count(*) FILTER (consent = 'No') AS denied_events,
       count(DISTINCT user_pseudo_id) FILTER (consent = 'No') AS denying_visitors,
       coalesce(sum(amount) FILTER (consent = 'No'), 0)::DOUBLE AS denied_revenue_usd,
       denied_events / events AS denied_share
FROM answers
GROUP BY geo_country

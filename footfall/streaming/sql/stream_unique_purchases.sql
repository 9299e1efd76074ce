SELECT ecommerce.transaction_id AS transaction_id,
       make_timestamp(event_timestamp // 1000000 * 1000000) AS purchased_at,
       user_pseudo_id, ecommerce.purchase_revenue_in_usd AS amount_usd,
       count(*) OVER (PARTITION BY ecommerce.transaction_id) AS deliveries
FROM raw_arrivals
WHERE ends_with(file_path, '.parquet') AND amount_usd > 0 AND transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY event_timestamp, user_pseudo_id, amount_usd) = 1

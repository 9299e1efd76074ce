SELECT COLUMNS('^(user_ltv_|device_|hostname|geo_|traffic_)'),
       purchase_revenue_usd, transaction_id, total_item_quantity
FROM (${plans/flatten_events})

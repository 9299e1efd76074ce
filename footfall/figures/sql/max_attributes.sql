SELECT * EXCLUDE (first_seen_date, last_seen_date, days_active, total_revenue_usd, total_transactions)
FROM (${marts/dim_users})

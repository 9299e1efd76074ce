coalesce(sum(purchase_revenue_usd::DECIMAL(24, 6)), 0)

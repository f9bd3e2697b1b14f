SELECT CAST(row_number() OVER (ORDER BY lifetime_revenue_usd DESC, customer_id) AS INTEGER) AS rank,
       customer_id, country, total_orders, lifetime_revenue_usd, days_since_last_order
FROM mart_customer_lifetime_value WHERE lifetime_revenue_usd IS NOT NULL
ORDER BY rank LIMIT 100

SELECT date_day, revenue_usd FROM mart_daily_revenue WHERE revenue_usd < 0
UNION ALL
SELECT CAST(NULL AS DATE), lifetime_revenue_usd FROM mart_customer_lifetime_value
WHERE lifetime_revenue_usd < 0

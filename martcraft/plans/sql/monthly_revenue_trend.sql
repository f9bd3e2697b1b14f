WITH m AS (
    SELECT date_trunc('month', date_day)::DATE AS month, count(*) AS days, CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(CAST(round(revenue_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue_usd
    FROM mart_daily_revenue GROUP BY 1
)
SELECT m.month, m.days, m.orders, m.revenue_usd, p.revenue_usd AS prev_revenue_usd,
       CASE WHEN p.revenue_usd <> 0 THEN m.revenue_usd / p.revenue_usd - 1 END AS growth
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE

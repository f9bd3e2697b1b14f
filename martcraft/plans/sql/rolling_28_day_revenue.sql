SELECT d.date_day, d.revenue_usd,
       CAST(sum(CAST(round(w.revenue_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue_28d,
       count(w.date_day) AS days_28d
FROM mart_daily_revenue d
JOIN mart_daily_revenue w ON w.date_day BETWEEN d.date_day - 27 AND d.date_day
GROUP BY d.date_day, d.revenue_usd

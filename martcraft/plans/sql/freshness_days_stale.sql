SELECT CAST(DATE '2026-07-02' - max(date_day) AS DOUBLE) AS metric_value,
       'latest revenue date: ' || strftime(max(date_day), '%Y-%m-%d') AS detail
FROM mart_daily_revenue

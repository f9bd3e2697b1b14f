WITH totals AS (
    SELECT (SELECT sum(CAST(round(revenue_usd * 100) AS BIGINT)) FROM mart_daily_revenue) AS m,
           (SELECT sum(cents) FROM completed_lines) AS l
)
SELECT CAST(m AS DOUBLE) / 100.0 AS mart_revenue, CAST(l AS DOUBLE) / 100.0 AS lines_revenue
FROM totals WHERE abs(m - l) >= 1

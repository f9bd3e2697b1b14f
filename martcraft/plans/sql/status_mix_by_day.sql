SELECT order_date, status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(round(line_revenue_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue_usd
FROM int_order_lines GROUP BY order_date, status

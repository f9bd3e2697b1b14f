-- Daily completed revenue over int_order_lines (DuckDB); money in whole cents until the end.
WITH lines AS (
    SELECT order_date, order_id, CAST(round(line_revenue_usd * 100) AS BIGINT) AS cents
    FROM int_order_lines
    WHERE status = 'completed'
),
days AS (
    SELECT order_date AS date_day, count(DISTINCT order_id) AS orders,
           count(*) AS order_lines, sum(cents) AS cents
    FROM lines
    GROUP BY order_date
)
SELECT date_day, orders, order_lines,
       CAST(cents AS DOUBLE) / 100.0 AS revenue_usd,
       CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) AS DOUBLE) / 100.0
           AS avg_order_value_usd
FROM days
ORDER BY date_day

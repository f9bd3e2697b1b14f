SELECT o.created_at::DATE AS order_date, o.currency, count(*) AS lines,
       CAST(round(sum(o.quantity * CAST(o.unit_price AS DECIMAL(18, 4))), 2) AS DOUBLE) AS local_amount,
       CAST(sum(CAST(round(l.line_revenue_usd * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS revenue_usd
FROM stg_orders o JOIN int_order_lines l ON o.order_line_id = l.order_line_id
WHERE o.status = 'completed'
GROUP BY 1, 2

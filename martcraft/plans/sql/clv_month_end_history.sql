WITH lines AS (SELECT * FROM completed_lines WHERE NOT is_orphan_order),
ends AS (
    SELECT (last_day(m))::DATE AS month_end
    FROM generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)
)
SELECT e.month_end, l.customer_id, count(DISTINCT l.order_id) AS total_orders,
       CAST(sum(l.cents) AS DOUBLE) / 100.0 AS lifetime_revenue_usd,
       CAST(e.month_end - max(l.order_date) AS BIGINT) AS days_since_last_order
FROM ends e JOIN lines l ON l.order_date <= e.month_end
GROUP BY e.month_end, l.customer_id

-- Lifetime value per customer over int_order_lines and stg_customers (DuckDB), as of 2026-07-02.
WITH lines AS (
    SELECT customer_id, order_date, order_id,
           CAST(round(line_revenue_usd * 100) AS BIGINT) AS cents
    FROM int_order_lines
    WHERE status = 'completed' AND NOT is_orphan_order
),
per_customer AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT order_id) AS total_orders, sum(cents) AS cents
    FROM lines
    GROUP BY customer_id
)
SELECT c.customer_id, c.email, c.country, c.signup_date,
       r.first_order_date, r.last_order_date, r.total_orders,
       CAST(r.cents AS DOUBLE) / 100.0 AS lifetime_revenue_usd,
       CAST(sign(r.cents) * ((2 * abs(r.cents) + r.total_orders) // (2 * r.total_orders)) AS DOUBLE)
           / 100.0 AS avg_order_value_usd,
       CAST(DATE '2026-07-02' - r.last_order_date AS BIGINT) AS days_since_last_order
FROM stg_customers c
JOIN per_customer r ON c.customer_id = r.customer_id

WITH lines AS (
    SELECT l.*, o.created_at
    FROM completed_lines l JOIN stg_orders o ON l.order_line_id = o.order_line_id
    WHERE NOT l.is_orphan_order
),
located AS (
    SELECT l.*, coalesce(h.country, 'Unknown') AS country_at_order
    FROM lines l LEFT JOIN customer_history h
        ON h.customer_id = l.customer_id AND h.valid_from <= l.created_at
       AND (h.valid_to IS NULL OR l.created_at < h.valid_to)
)
SELECT date_trunc('month', order_date)::DATE AS month, country_at_order AS country,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue_usd
FROM located GROUP BY 1, 2

-- Days from a line's first completion to its first later refund, over raw_parsed and stg_products (DuckDB).
WITH events AS (
    SELECT order_line_id, event_time, lower(trim(status)) AS status, nullif(trim(product_id), '') AS product
    FROM raw_parsed WHERE event_time IS NOT NULL
),
done AS (
    SELECT order_line_id, min(event_time) AS completed_at FROM events WHERE status = 'completed' GROUP BY order_line_id
),
refunds AS (
    SELECT d.order_line_id, d.completed_at, e.event_time AS refunded_at, e.product,
           row_number() OVER (PARTITION BY d.order_line_id ORDER BY e.event_time, e.product NULLS LAST) AS place
    FROM done d JOIN events e ON e.order_line_id = d.order_line_id
    WHERE e.status = 'refunded' AND e.event_time > d.completed_at
),
lags AS (
    SELECT coalesce(p.category, 'Unknown product') AS category,
           CAST(CAST(refunded_at AS DATE) - CAST(completed_at AS DATE) AS INTEGER) AS lag
    FROM refunds r LEFT JOIN stg_products p ON p.product_id = r.product
    WHERE place = 1
)
SELECT category, count(*) AS refunded_lines, min(lag) AS min_lag_days, CAST(median(lag) AS DOUBLE) AS median_lag_days,
       avg(lag) AS avg_lag_days, max(lag) AS max_lag_days
FROM lags GROUP BY category

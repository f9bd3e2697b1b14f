-- The daily mart from the rows loaded by 2026-01-01 03:00:00 (DuckDB).
WITH known AS (
    SELECT order_line_id, outcome, c_order_id AS order_id, c_quantity AS quantity,
           c_unit_price_usd AS unit_price_usd, c_status AS status, c_created_at AS created_at
    FROM (
        SELECT *,
            row_number() OVER (
                PARTITION BY line_key
                ORDER BY c_created_at DESC NULLS LAST, c_order_id ASC NULLS LAST,
                         c_customer_id ASC NULLS LAST, c_product_id ASC NULLS LAST,
                         c_quantity ASC NULLS LAST, c_unit_price ASC NULLS LAST,
                         c_unit_price_usd ASC NULLS LAST, c_currency ASC NULLS LAST,
                         c_status ASC NULLS LAST) AS known_rank,
            CASE WHEN c_order_id IS NULL OR c_created_at IS NULL
                      OR NOT coalesce(c_quantity > 0, false)
                      OR NOT coalesce(c_unit_price >= 0, false) THEN 'rejected' ELSE 'kept' END
                AS validity
        FROM ranked_orders WHERE loaded_at <= TIMESTAMP '2026-01-01 03:00:00'
    ) WHERE known_rank = 1 AND validity = 'kept'
),
days AS (
    SELECT created_at::DATE AS date_day, count(DISTINCT order_id) AS orders, count(*) AS order_lines,
           sum(CAST(round(quantity * unit_price_usd, 2) * 100 AS BIGINT)) AS cents
    FROM known WHERE status = 'completed' GROUP BY 1
)
SELECT date_day, orders, order_lines, CAST(cents AS DOUBLE) / 100.0 AS revenue_usd,
       CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) AS DOUBLE) / 100.0
           AS avg_order_value_usd
FROM days

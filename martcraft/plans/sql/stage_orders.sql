-- Staged order lines, written for DuckDB over the raw tables as views.
WITH cleaned AS (
    SELECT
        order_line_id,
        nullif(trim(order_id), '') AS order_id,
        nullif(trim(customer_id), '') AS customer_id,
        nullif(trim(product_id), '') AS product_id,
        try_cast(quantity AS INTEGER) AS quantity,
        try_cast(unit_price AS DECIMAL(18, 4)) AS unit_price,
        upper(trim(currency)) AS currency,
        lower(trim(status)) AS status,
        coalesce(
            CASE WHEN regexp_full_match(trim(created_at), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                 THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') END,
            CASE WHEN regexp_full_match(trim(created_at), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
                 THEN try_strptime(trim(created_at), '%m/%d/%Y %H:%M') END,
            CASE WHEN regexp_full_match(trim(created_at), '\d{4}-\d{1,2}-\d{1,2}')
                 THEN try_strptime(trim(created_at), '%Y-%m-%d') END
        ) AS created_at
    FROM raw_orders
),
priced AS (
    SELECT *,
        unit_price * CASE currency WHEN 'USD' THEN 1.00::DECIMAL(3, 2)
                                   WHEN 'EUR' THEN 1.08::DECIMAL(3, 2)
                                   WHEN 'GBP' THEN 1.27::DECIMAL(3, 2) END AS unit_price_usd
    FROM cleaned
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY order_line_id
            ORDER BY created_at DESC NULLS LAST, order_id ASC NULLS LAST,
                     customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                     quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                     unit_price_usd ASC NULLS LAST, currency ASC NULLS LAST,
                     status ASC NULLS LAST
        ) AS rn
    FROM priced
)
SELECT order_line_id, order_id, customer_id, product_id, quantity,
       CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(unit_price_usd AS DOUBLE) AS unit_price_usd,
       currency, status, created_at
FROM ranked
WHERE rn = 1 AND order_id IS NOT NULL AND created_at IS NOT NULL
  AND quantity > 0 AND unit_price >= 0

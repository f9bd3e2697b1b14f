-- Every raw order row with its copy rank and outcome (DuckDB).
WITH cleaned AS (
    SELECT order_line_id AS line_key, *,
        nullif(trim(order_id), '') AS c_order_id,
        nullif(trim(customer_id), '') AS c_customer_id,
        nullif(trim(product_id), '') AS c_product_id,
        try_cast(quantity AS INTEGER) AS c_quantity,
        try_cast(unit_price AS DECIMAL(18, 4)) AS c_unit_price,
        upper(trim(currency)) AS c_currency,
        lower(trim(status)) AS c_status,
        event_time AS c_created_at
    FROM raw_parsed
),
priced AS (
    SELECT *,
        c_unit_price * CASE c_currency WHEN 'USD' THEN 1.00::DECIMAL(3, 2)
                                       WHEN 'EUR' THEN 1.08::DECIMAL(3, 2)
                                       WHEN 'GBP' THEN 1.27::DECIMAL(3, 2) END AS c_unit_price_usd
    FROM cleaned
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY line_key
            ORDER BY c_created_at DESC NULLS LAST, c_order_id ASC NULLS LAST,
                     c_customer_id ASC NULLS LAST, c_product_id ASC NULLS LAST,
                     c_quantity ASC NULLS LAST, c_unit_price ASC NULLS LAST,
                     c_unit_price_usd ASC NULLS LAST, c_currency ASC NULLS LAST,
                     c_status ASC NULLS LAST
        ) AS rn
    FROM priced
)
SELECT *,
    CASE WHEN rn > 1 THEN 'duplicate'
         WHEN c_order_id IS NULL THEN 'missing_order_id'
         WHEN c_created_at IS NULL THEN 'bad_created_at'
         WHEN coalesce(c_quantity <= 0, true) THEN 'bad_quantity'
         WHEN coalesce(c_unit_price < 0, true) THEN 'negative_price'
         ELSE 'kept' END AS outcome
FROM ranked

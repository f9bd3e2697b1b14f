-- Order lines with their revenue in USD and what customers and catalog say about them (DuckDB).
-- Lines of known and of unknown customers are found apart and put together again.
WITH revenue AS (
    SELECT *, round(quantity * CAST(unit_price_usd AS DECIMAL(18, 6)), 2) AS amount,
           (SELECT first(struct_pack(category, product_name)) FROM stg_products
            WHERE stg_products.product_id = stg_orders.product_id) AS listing
    FROM stg_orders
),
placed AS (
    SELECT revenue.*, country AS customer_country, FALSE AS is_orphan_order
    FROM revenue JOIN stg_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT revenue.*, TRUE AS is_orphan_order FROM revenue ANTI JOIN stg_customers USING (customer_id)
)
SELECT order_line_id, order_id, CAST(created_at AS DATE) AS order_date, customer_id, product_id, quantity,
       unit_price_usd, currency, status, CAST(amount AS DOUBLE) AS line_revenue_usd, customer_country,
       listing.category AS product_category, listing.product_name AS product_name, is_orphan_order
FROM placed

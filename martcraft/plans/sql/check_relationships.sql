SELECT 'customer_id' AS column_name, o.order_line_id, o.customer_id AS value
FROM stg_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'product_id', o.order_line_id, o.product_id
FROM stg_orders o
WHERE o.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = o.product_id)

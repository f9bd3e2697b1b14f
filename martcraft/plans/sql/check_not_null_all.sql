SELECT 'stg_orders' AS relation, 'order_line_id' AS column_name,
       count(*) FILTER (WHERE order_line_id IS NULL) AS null_rows FROM stg_orders
UNION ALL SELECT 'stg_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_orders
UNION ALL SELECT 'stg_orders', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM stg_orders
UNION ALL SELECT 'stg_customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_customers
UNION ALL SELECT 'stg_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
UNION ALL SELECT 'int_order_lines', 'order_line_id', count(*) FILTER (WHERE order_line_id IS NULL) FROM int_order_lines
UNION ALL SELECT 'int_order_lines', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM int_order_lines
UNION ALL SELECT 'int_order_lines', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM int_order_lines
UNION ALL SELECT 'mart_daily_revenue', 'date_day', count(*) FILTER (WHERE date_day IS NULL) FROM mart_daily_revenue
UNION ALL SELECT 'mart_daily_revenue', 'revenue_usd', count(*) FILTER (WHERE revenue_usd IS NULL) FROM mart_daily_revenue
UNION ALL SELECT 'mart_customer_lifetime_value', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM mart_customer_lifetime_value
UNION ALL SELECT 'mart_customer_lifetime_value', 'lifetime_revenue_usd', count(*) FILTER (WHERE lifetime_revenue_usd IS NULL) FROM mart_customer_lifetime_value

SELECT 'stg_orders' AS relation, 'order_line_id' AS column_name, order_line_id AS value, count(*) AS n
FROM stg_orders WHERE order_line_id IS NOT NULL GROUP BY order_line_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers', 'customer_id', customer_id, count(*)
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_products', 'product_id', product_id, count(*)
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'int_order_lines', 'order_line_id', order_line_id, count(*)
FROM int_order_lines WHERE order_line_id IS NOT NULL GROUP BY order_line_id HAVING count(*) > 1
UNION ALL
SELECT 'mart_daily_revenue', 'date_day', strftime(date_day, '%Y-%m-%d'), count(*)
FROM mart_daily_revenue WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1
UNION ALL
SELECT 'mart_customer_lifetime_value', 'customer_id', customer_id, count(*)
FROM mart_customer_lifetime_value WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) > 1

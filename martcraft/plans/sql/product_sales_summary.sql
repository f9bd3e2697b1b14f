SELECT product_id, max(product_name) AS product_name, max(product_category) AS product_category,
       count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue_usd,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM completed_lines GROUP BY product_id

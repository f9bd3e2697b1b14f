SELECT nullif(order_line_id, '') AS order_line_id, nullif(order_id, '') AS order_id,
       nullif(customer_id, '') AS customer_id, nullif(product_id, '') AS product_id,
       nullif(quantity, '') AS quantity, nullif(unit_price, '') AS unit_price,
       nullif(currency, '') AS currency, nullif(status, '') AS status,
       nullif(created_at, '') AS created_at, loaded_at
FROM raw_orders

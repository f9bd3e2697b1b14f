SELECT order_line_id, order_id, customer_id, product_id, quantity, unit_price, currency, status,
       created_at, loaded_at, outcome AS reason
FROM ranked_orders WHERE outcome <> 'kept'

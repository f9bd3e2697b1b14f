SELECT nullif(product_id, '') AS product_id, nullif(sku, '') AS sku,
       nullif(product_name, '') AS product_name, nullif(category, '') AS category,
       nullif(unit_price_raw, '') AS unit_price_raw
FROM raw_products

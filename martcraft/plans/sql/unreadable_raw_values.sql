-- Raw values that are no number, date or time, over raw_parsed and the raw tables (DuckDB).
WITH typed AS (
    SELECT 'raw_orders' AS relation, 'quantity' AS column_name, quantity AS value,
           regexp_full_match(trim(quantity), '[+-]?[0-9]+') AND try_cast(trim(quantity) AS INTEGER) IS NOT NULL AS readable
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'unit_price', unit_price,
           regexp_full_match(trim(unit_price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'created_at', created_at, event_time IS NOT NULL FROM raw_parsed
    UNION ALL
    SELECT 'raw_customers', 'signup_date', signup_date,
           regexp_full_match(trim(signup_date), '\d{4}-\d{1,2}-\d{1,2}') AND try_strptime(trim(signup_date), '%Y-%m-%d') IS NOT NULL
    FROM raw_customers
    UNION ALL
    SELECT 'raw_customers', 'updated_at', updated_at,
           CASE WHEN regexp_full_match(trim(updated_at), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                ELSE regexp_full_match(trim(updated_at), '\d{4}-\d{1,2}-\d{1,2}')
                     AND try_strptime(trim(updated_at), '%Y-%m-%d') IS NOT NULL END
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', 'unit_price_raw', unit_price_raw,
           regexp_full_match(trim(regexp_replace(unit_price_raw, '[$,]', '', 'g')),
                             '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    FROM raw_products
)
SELECT relation, column_name, value, count(*) AS row_count
FROM typed WHERE value IS NOT NULL AND NOT readable
GROUP BY relation, column_name, value

WITH tests AS (
    SELECT 'unique:' || relation || '.' || column_name AS test_name, count(*) AS failures
    FROM chk_unique GROUP BY 1
    UNION ALL
    SELECT 'not_null:' || relation || '.' || column_name, null_rows FROM chk_not_null
    UNION ALL
    SELECT 'relationships:stg_orders.' || column_name, count(*) FROM chk_relationships GROUP BY 1
    UNION ALL
    SELECT 'accepted_values:stg_orders.' || column_name, count(*) FROM chk_accepted GROUP BY 1
    UNION ALL
    SELECT 'rule:no_negative_revenue', count(*) FROM chk_negative
    UNION ALL
    SELECT 'rule:revenue_reconciles', count(*) FROM chk_reconciles
    UNION ALL
    SELECT 'rule:no_future_orders', count(*) FROM chk_future
),
names AS (
    SELECT unnest([
        'unique:stg_orders.order_line_id', 'unique:stg_customers.customer_id',
        'unique:stg_products.product_id', 'unique:int_order_lines.order_line_id',
        'unique:mart_daily_revenue.date_day', 'unique:mart_customer_lifetime_value.customer_id',
        'not_null:stg_orders.order_line_id', 'not_null:stg_orders.order_id',
        'not_null:stg_orders.created_at', 'not_null:stg_customers.customer_id',
        'not_null:stg_products.product_id', 'not_null:int_order_lines.order_line_id',
        'not_null:int_order_lines.order_id', 'not_null:int_order_lines.order_date',
        'not_null:mart_daily_revenue.date_day', 'not_null:mart_daily_revenue.revenue_usd',
        'not_null:mart_customer_lifetime_value.customer_id',
        'not_null:mart_customer_lifetime_value.lifetime_revenue_usd',
        'relationships:stg_orders.customer_id', 'relationships:stg_orders.product_id',
        'accepted_values:stg_orders.currency', 'accepted_values:stg_orders.status',
        'rule:no_negative_revenue', 'rule:revenue_reconciles', 'rule:no_future_orders']) AS test_name
)
SELECT n.test_name, CAST(coalesce(sum(t.failures), 0) AS BIGINT) AS failures,
       CASE WHEN coalesce(sum(t.failures), 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM names n LEFT JOIN tests t ON n.test_name = t.test_name
GROUP BY n.test_name

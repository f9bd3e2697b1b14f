-- Pairs of products in one completed order over stg_orders, by a plain self-join (DuckDB).
WITH bought AS (
    SELECT DISTINCT order_id, product_id FROM stg_orders WHERE status = 'completed' AND product_id IS NOT NULL
),
held AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) * (SELECT count(DISTINCT order_id) FROM bought) AS DOUBLE) / any_value(x.n * y.n) AS lift
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN held x ON x.product_id = a.product_id
JOIN held y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id

WITH priced AS (
    SELECT *, try_cast(regexp_replace(unit_price_raw, '[$,]', '', 'g') AS DECIMAL(18, 4)) AS price
    FROM raw_products
)
SELECT product_id, count(*) AS candidate_rows, CAST(min(price) AS DOUBLE) AS min_price,
       CAST(max(price) AS DOUBLE) AS max_price, CAST(max(price) AS DOUBLE) AS kept_price,
       CAST(arg_max(price, unit_price_raw) AS DOUBLE) AS text_order_price,
       max(price) IS DISTINCT FROM arg_max(price, unit_price_raw) AS disagree
FROM priced GROUP BY product_id HAVING count(*) >= 2

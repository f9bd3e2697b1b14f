-- Catalog at the highest price per product, written for DuckDB over the raw tables as views.
WITH priced AS (
    SELECT *,
        try_cast(regexp_replace(unit_price_raw, '[$,]', '', 'g') AS DECIMAL(18, 4)) AS price
    FROM raw_products
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY product_id
            ORDER BY price DESC NULLS LAST, product_id ASC NULLS LAST, sku ASC NULLS LAST,
                     product_name ASC NULLS LAST, category ASC NULLS LAST,
                     unit_price_raw ASC NULLS LAST
        ) AS rn
    FROM priced
)
SELECT product_id,
       nullif(trim(sku), '') AS sku,
       trim(product_name) AS product_name,
       coalesce(nullif(trim(category), ''), 'Uncategorized') AS category,
       CAST(price AS DOUBLE) AS unit_price_usd
FROM ranked
WHERE rn = 1 AND trim(product_id) <> ''

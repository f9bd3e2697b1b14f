-- Price versions over the dated catalog extracts (DuckDB).
WITH prices AS (
    SELECT product_id, extract_date,
           max(try_cast(trim(regexp_replace(unit_price_raw, '[$,]', '', 'g')) AS DECIMAL(38, 10))) AS price
    FROM raw_catalog_extracts
    GROUP BY product_id, extract_date
    HAVING price IS NOT NULL
),
steps AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY extract_date) AS before FROM prices
)
SELECT product_id, CAST(price AS DOUBLE) AS unit_price_usd, extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY product_id ORDER BY extract_date) AS valid_to
FROM steps
WHERE before IS DISTINCT FROM price

SELECT date_trunc('month', order_date)::DATE AS month,
       coalesce(product_category, 'Unknown product') AS category,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue_usd
FROM completed_lines GROUP BY 1, 2

WITH paid AS (
    SELECT product_id, count(*) AS lines,
           CAST(sum(CAST(unit_price_usd AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS avg_line_price_usd
    FROM completed_lines WHERE unit_price_usd IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, p.lines, p.avg_line_price_usd, s.unit_price_usd AS catalog_price_usd,
       CASE WHEN s.unit_price_usd <> 0 THEN p.avg_line_price_usd / s.unit_price_usd END AS ratio
FROM paid p JOIN stg_products s ON p.product_id = s.product_id

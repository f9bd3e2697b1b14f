-- Completed enriched lines with revenue in whole cents (DuckDB).
SELECT *, CAST(round(line_revenue_usd * 100) AS BIGINT) AS cents
FROM int_order_lines
WHERE status = 'completed'

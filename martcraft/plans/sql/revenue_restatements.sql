-- First publication of each day (rows loaded by the next day 03:00) against the final mart,
-- by brute force over every candidate day (DuckDB).
WITH days AS (SELECT DISTINCT c_created_at::DATE AS d FROM ranked_orders WHERE c_created_at IS NOT NULL),
known AS (
    SELECT d.d AS pub_day, r.*,
        row_number() OVER (
            PARTITION BY d.d, r.line_key
            ORDER BY r.c_created_at DESC NULLS LAST, r.c_order_id ASC NULLS LAST,
                     r.c_customer_id ASC NULLS LAST, r.c_product_id ASC NULLS LAST,
                     r.c_quantity ASC NULLS LAST, r.c_unit_price ASC NULLS LAST,
                     r.c_unit_price_usd ASC NULLS LAST, r.c_currency ASC NULLS LAST,
                     r.c_status ASC NULLS LAST) AS known_rank
    FROM days d JOIN ranked_orders r ON r.loaded_at <= d.d + INTERVAL 1 DAY + INTERVAL 3 HOUR
),
first_pub AS (
    SELECT pub_day AS date_day, count(*) AS first_lines,
           sum(CAST(round(c_quantity * c_unit_price_usd, 2) * 100 AS BIGINT)) AS first_cents
    FROM known
    WHERE known_rank = 1 AND c_created_at::DATE = pub_day AND c_status = 'completed'
      AND c_order_id IS NOT NULL AND coalesce(c_quantity > 0, false)
      AND coalesce(c_unit_price >= 0, false)
    GROUP BY pub_day
),
final AS (
    SELECT date_day, order_lines AS final_lines,
           CAST(round(revenue_usd * 100) AS BIGINT) AS final_cents
    FROM mart_daily_revenue
)
SELECT coalesce(f.date_day, m.date_day) AS date_day, f.first_lines,
       CAST(f.first_cents AS DOUBLE) / 100.0 AS first_revenue_usd, m.final_lines,
       CAST(m.final_cents AS DOUBLE) / 100.0 AS final_revenue_usd,
       NOT (f.first_lines IS NOT DISTINCT FROM m.final_lines
            AND f.first_cents IS NOT DISTINCT FROM m.final_cents) AS restated
FROM first_pub f FULL OUTER JOIN final m ON f.date_day = m.date_day

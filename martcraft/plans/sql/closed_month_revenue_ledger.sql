-- Known revenue per order month at every close, and its change since the close before (DuckDB).
WITH posting AS (
    SELECT CAST(unnest(generate_series(
               (SELECT date_trunc('month', min(loaded_at) - INTERVAL 1 MONTH) FROM raw_orders),
               (SELECT date_trunc('month', max(loaded_at) - INTERVAL 3 HOUR - INTERVAL 1 MICROSECOND) FROM raw_orders),
               INTERVAL 1 MONTH)) AS DATE) AS posting_month
),
known AS (
    SELECT posting_month, date_trunc('month', c_created_at)::DATE AS order_month, count(*) AS lines,
           coalesce(sum(CAST(round(c_quantity * c_unit_price_usd, 2) * 100 AS BIGINT)), 0) AS cents
    FROM (
        SELECT p.posting_month, r.*,
               row_number() OVER (PARTITION BY p.posting_month, r.line_key ORDER BY r.rn) AS known_rank
        FROM posting p JOIN ranked_orders r
          ON r.loaded_at <= p.posting_month + INTERVAL 1 MONTH + INTERVAL 3 HOUR
    )
    WHERE known_rank = 1 AND c_status = 'completed' AND c_order_id IS NOT NULL AND c_created_at IS NOT NULL
      AND c_quantity > 0 AND c_unit_price >= 0
    GROUP BY 1, 2
),
grid AS (
    SELECT p.posting_month, o.order_month, coalesce(k.lines, 0) AS lines, coalesce(k.cents, 0) AS cents
    FROM posting p CROSS JOIN (SELECT DISTINCT order_month FROM known) o
    LEFT JOIN known k ON k.posting_month = p.posting_month AND k.order_month = o.order_month
),
steps AS (
    SELECT posting_month, order_month,
           lines - lag(lines, 1, 0) OVER (PARTITION BY order_month ORDER BY posting_month) AS lines_change,
           cents - lag(cents, 1, 0) OVER (PARTITION BY order_month ORDER BY posting_month) AS cents_change
    FROM grid
)
SELECT posting_month, order_month, CAST(lines_change AS BIGINT) AS lines_change,
       CAST(cents_change AS DOUBLE) / 100.0 AS revenue_change_usd
FROM steps WHERE lines_change <> 0 OR cents_change <> 0

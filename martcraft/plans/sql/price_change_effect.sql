-- Units around each catalog price change against the shop's trend (DuckDB).
WITH changes AS (
    SELECT product_id, valid_from AS changed_on, unit_price_usd AS new_price_usd,
           lag(unit_price_usd) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price_usd
    FROM price_versions
),
sales AS (
    SELECT product_id, created_at::DATE AS day, quantity FROM stg_orders WHERE status = 'completed'
),
counted AS (
    SELECT c.*,
        (SELECT coalesce(sum(quantity), 0) FROM sales s WHERE s.product_id = c.product_id
            AND day >= changed_on - 28 AND day < changed_on) AS units_before,
        (SELECT coalesce(sum(quantity), 0) FROM sales s WHERE s.product_id = c.product_id
            AND day >= changed_on AND day < changed_on + 28) AS units_sold_after,
        (SELECT sum(quantity) FROM sales WHERE day >= changed_on - 28 AND day < changed_on) AS shop_before,
        (SELECT sum(quantity) FROM sales WHERE day >= changed_on AND day < changed_on + 28) AS shop_after
    FROM changes c WHERE old_price_usd IS NOT NULL
),
closed AS (
    SELECT *, CASE WHEN changed_on + 28 <= DATE '2026-07-02' THEN units_sold_after END AS units_after FROM counted
)
SELECT product_id, changed_on, old_price_usd, new_price_usd, CAST(units_before AS BIGINT) AS units_before,
       CAST(units_after AS BIGINT) AS units_after,
       (CAST(units_after AS DOUBLE) / nullif(units_before, 0))
           / nullif(CAST(shop_after AS DOUBLE) / nullif(shop_before, 0), 0) AS uplift
FROM closed

WITH v AS (
    SELECT CAST(round(lifetime_revenue_usd * 100) AS BIGINT) AS cents,
           row_number() OVER (ORDER BY lifetime_revenue_usd DESC, customer_id) AS pos,
           count(*) OVER () AS n, sum(CAST(round(lifetime_revenue_usd * 100) AS BIGINT)) OVER () AS t
    FROM mart_customer_lifetime_value WHERE lifetime_revenue_usd IS NOT NULL
),
slices AS (
    SELECT 0.01::DOUBLE AS top_share, cents, pos, n, t FROM v WHERE pos <= ceil(0.01 * n)
    UNION ALL
    SELECT 0.1::DOUBLE, cents, pos, n, t FROM v WHERE pos <= ceil(0.1 * n)
    UNION ALL
    SELECT 0.5::DOUBLE, cents, pos, n, t FROM v WHERE pos <= ceil(0.5 * n)
)
SELECT top_share, CAST(ceil(top_share * max(n)) AS BIGINT) AS customers,
       CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue_usd,
       CASE WHEN max(t) <> 0 THEN CAST(sum(cents) AS DOUBLE) / max(t) END AS revenue_share
FROM slices GROUP BY top_share

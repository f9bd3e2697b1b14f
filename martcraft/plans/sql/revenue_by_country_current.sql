SELECT date_trunc('month', order_date)::DATE AS month,
       CASE WHEN is_orphan_order THEN 'Unattributed' ELSE customer_country END AS country,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(cents) AS DOUBLE) / 100.0 AS revenue_usd
FROM completed_lines GROUP BY 1, 2

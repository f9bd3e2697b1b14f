WITH lines AS (SELECT * FROM completed_lines WHERE NOT is_orphan_order),
firsts AS (SELECT customer_id, min(order_date) AS first_day FROM lines GROUP BY 1)
SELECT l.order_date, CASE WHEN l.order_date = f.first_day THEN 'new' ELSE 'returning' END AS segment,
       count(DISTINCT l.customer_id) AS customers, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.cents) AS DOUBLE) / 100.0 AS revenue_usd
FROM lines l JOIN firsts f ON l.customer_id = f.customer_id
GROUP BY 1, 2

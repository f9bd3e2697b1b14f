SELECT * FROM (
    SELECT order_id, count(*) AS lines, count(DISTINCT order_date) AS dates,
           count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
               AS customers,
           count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses
    FROM int_order_lines GROUP BY order_id
) WHERE dates > 1 OR customers > 1 OR statuses > 1

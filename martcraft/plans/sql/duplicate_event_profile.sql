SELECT r.order_line_id, count(*) AS copies,
       count(DISTINCT r.created_at) + max(CASE WHEN r.created_at IS NULL THEN 1 ELSE 0 END)
           AS distinct_created_at,
       min(r.loaded_at) AS first_loaded_at, max(r.loaded_at) AS last_loaded_at,
       count(DISTINCT lower(trim(r.status)))
           + max(CASE WHEN r.status IS NULL THEN 1 ELSE 0 END) > 1 AS status_changed,
       bool_or(s.order_line_id IS NOT NULL) AS survives
FROM raw_orders r LEFT JOIN stg_orders s ON r.order_line_id = s.order_line_id
GROUP BY r.order_line_id HAVING count(*) >= 2

-- Raw order rows with the event time read by the three layouts (DuckDB).
SELECT *,
    coalesce(
        CASE WHEN regexp_full_match(trim(created_at), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
             THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(trim(created_at), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
             THEN try_strptime(trim(created_at), '%m/%d/%Y %H:%M') END,
        CASE WHEN regexp_full_match(trim(created_at), '\d{4}-\d{1,2}-\d{1,2}')
             THEN try_strptime(trim(created_at), '%Y-%m-%d') END
    ) AS event_time
FROM raw_orders

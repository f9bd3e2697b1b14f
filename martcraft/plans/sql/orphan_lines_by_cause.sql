WITH ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY customer_id
            ORDER BY extract_date DESC NULLS LAST,
                     try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') DESC NULLS LAST,
                     customer_id ASC NULLS LAST, first_name ASC NULLS LAST,
                     last_name ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST,
                     signup_date ASC NULLS LAST, updated_at ASC NULLS LAST,
                     extract_date ASC NULLS LAST
        ) AS rn
    FROM raw_customers
),
current_rows AS (
    SELECT customer_id, nullif(lower(trim(email)), '') AS email,
           try_cast(trim(signup_date) AS DATE) AS signup_date
    FROM ranked WHERE rn = 1
),
dropped AS (
    SELECT customer_id FROM (
        SELECT customer_id, row_number() OVER (PARTITION BY email ORDER BY signup_date ASC NULLS LAST,
                                               customer_id ASC NULLS LAST) AS email_rank
        FROM current_rows WHERE email IS NOT NULL
    ) WHERE email_rank > 1
),
tagged AS (
    SELECT l.*, CASE WHEN l.customer_id IS NULL THEN 'missing_id'
                     WHEN d.customer_id IS NOT NULL THEN 'merged_account'
                     ELSE 'unknown_account' END AS cause
    FROM int_order_lines l LEFT JOIN dropped d ON l.customer_id = d.customer_id
    WHERE l.is_orphan_order
)
SELECT cause, count(*) AS lines, count(*) FILTER (WHERE status = 'completed') AS completed_lines,
       CAST(sum(CAST(round(line_revenue_usd * 100) AS BIGINT)) FILTER (WHERE status = 'completed')
            AS DOUBLE) / 100.0 AS completed_revenue_usd
FROM tagged GROUP BY cause

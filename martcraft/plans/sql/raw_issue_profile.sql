WITH customer_ranked AS (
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
    FROM customer_ranked WHERE rn = 1
),
email_ranked AS (
    SELECT row_number() OVER (PARTITION BY email ORDER BY signup_date ASC NULLS LAST,
                              customer_id ASC NULLS LAST) AS email_rank
    FROM current_rows WHERE email IS NOT NULL
),
per_line AS (
    SELECT order_line_id, count(*) AS copies,
           bool_or(coalesce(try_cast(quantity AS INTEGER) < 0, false)) AS neg,
           bool_or(event_time IS NULL) AS bad_ts,
           bool_or(nullif(trim(customer_id), '') IS NULL) AS no_customer
    FROM raw_parsed GROUP BY order_line_id
)
SELECT 'raw_products' AS metric, count(*)::BIGINT AS value FROM raw_products
UNION ALL SELECT 'duplicate_product_skus', (count(*) - count(DISTINCT product_id))::BIGINT FROM raw_products
UNION ALL SELECT 'products_missing_category',
    (count(*) FILTER (WHERE coalesce(trim(category), '') = ''))::BIGINT FROM raw_products
UNION ALL SELECT 'raw_customers', count(*)::BIGINT FROM current_rows
UNION ALL SELECT 'customers_missing_email', (count(*) FILTER (WHERE email IS NULL))::BIGINT FROM current_rows
UNION ALL SELECT 'duplicate_customer_emails', (count(*) FILTER (WHERE email_rank > 1))::BIGINT FROM email_ranked
UNION ALL SELECT 'raw_order_lines', coalesce(sum(copies), 0)::BIGINT FROM per_line
UNION ALL SELECT 'duplicate_order_lines', coalesce(sum(copies) - count(*), 0)::BIGINT FROM per_line
UNION ALL SELECT 'negative_quantities', (count(*) FILTER (WHERE neg))::BIGINT FROM per_line
UNION ALL SELECT 'unparseable_timestamps', (count(*) FILTER (WHERE bad_ts))::BIGINT FROM per_line
UNION ALL SELECT 'orphan_order_lines_no_customer', (count(*) FILTER (WHERE no_customer))::BIGINT FROM per_line

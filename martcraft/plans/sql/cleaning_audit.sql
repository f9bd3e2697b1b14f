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
        ) AS rn,
        nullif(lower(trim(email)), '') AS c_email,
        try_cast(trim(signup_date) AS DATE) AS c_signup
    FROM raw_customers
),
current_rows AS (SELECT * FROM customer_ranked WHERE rn = 1),
merged AS (
    SELECT customer_id FROM (
        SELECT customer_id, row_number() OVER (PARTITION BY c_email
                                               ORDER BY c_signup ASC NULLS LAST,
                                                        customer_id ASC NULLS LAST) AS email_rank
        FROM current_rows WHERE c_email IS NOT NULL
    ) WHERE email_rank > 1
),
customer_outcomes AS (
    SELECT 'superseded' AS outcome FROM customer_ranked WHERE rn > 1
    UNION ALL
    SELECT CASE WHEN m.customer_id IS NOT NULL THEN 'merged' ELSE 'kept' END
    FROM current_rows c LEFT JOIN merged m ON c.customer_id = m.customer_id
),
product_outcomes AS (
    SELECT CASE WHEN row_number() OVER (
                PARTITION BY product_id
                ORDER BY try_cast(regexp_replace(unit_price_raw, '[$,]', '', 'g') AS DECIMAL(18, 4))
                         DESC NULLS LAST, product_id ASC NULLS LAST, sku ASC NULLS LAST,
                         product_name ASC NULLS LAST, category ASC NULLS LAST,
                         unit_price_raw ASC NULLS LAST) > 1 OR coalesce(trim(product_id), '') = ''
                THEN 'duplicate' ELSE 'kept' END AS outcome
    FROM raw_products
)
SELECT 'stg_orders' AS relation, outcome, count(*) AS row_count FROM ranked_orders GROUP BY outcome
UNION ALL
SELECT 'stg_customers', outcome, count(*) FROM customer_outcomes GROUP BY outcome
UNION ALL
SELECT 'stg_products', outcome, count(*) FROM product_outcomes GROUP BY outcome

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
by_email AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY signup_date ASC NULLS LAST,
                                 customer_id ASC NULLS LAST) AS email_rank
    FROM current_rows WHERE email IS NOT NULL
)
SELECT d.customer_id, d.email, d.signup_date, s.customer_id AS survivor_customer_id,
       s.signup_date AS survivor_signup_date
FROM by_email d JOIN by_email s ON d.email = s.email AND s.email_rank = 1
WHERE d.email_rank > 1

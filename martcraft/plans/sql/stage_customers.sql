-- Current customers after the email merge, written for DuckDB over the raw tables as views.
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
cleaned AS (
    SELECT customer_id,
           trim(first_name) AS first_name,
           trim(last_name) AS last_name,
           nullif(lower(trim(email)), '') AS email,
           coalesce(nullif(trim(country), ''), 'Unknown') AS country,
           try_cast(trim(signup_date) AS DATE) AS signup_date,
           try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') AS updated_at
    FROM ranked
    WHERE rn = 1
),
merged AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY email
            ORDER BY signup_date ASC NULLS LAST, customer_id ASC NULLS LAST
        ) AS email_rank
    FROM cleaned
)
SELECT customer_id, first_name, last_name, email, country, signup_date, updated_at
FROM merged
WHERE email IS NULL OR email_rank = 1

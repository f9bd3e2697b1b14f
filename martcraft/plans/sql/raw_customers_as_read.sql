SELECT nullif(customer_id, '') AS customer_id, nullif(first_name, '') AS first_name,
       nullif(last_name, '') AS last_name, nullif(email, '') AS email,
       nullif(country, '') AS country, nullif(signup_date, '') AS signup_date,
       nullif(updated_at, '') AS updated_at, extract_date
FROM raw_customers

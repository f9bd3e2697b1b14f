-- Type-2 customer history by its definition: the CRM state at every extract
-- date, folded in order (DuckDB; one state per extract, for testing).
WITH dates AS (SELECT DISTINCT extract_date AS seq FROM raw_customers),
visible AS (
    SELECT d.seq, r.* FROM dates d JOIN raw_customers r ON r.extract_date <= d.seq
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY seq, customer_id
            ORDER BY extract_date DESC NULLS LAST,
                     try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') DESC NULLS LAST,
                     customer_id ASC NULLS LAST, first_name ASC NULLS LAST,
                     last_name ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST,
                     signup_date ASC NULLS LAST, updated_at ASC NULLS LAST,
                     extract_date ASC NULLS LAST
        ) AS rn
    FROM visible
),
cleaned AS (
    SELECT seq, customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
           nullif(lower(trim(email)), '') AS email,
           coalesce(nullif(trim(country), ''), 'Unknown') AS country,
           try_cast(trim(signup_date) AS DATE) AS signup_date,
           try_strptime(trim(updated_at), '%Y-%m-%d %H:%M:%S') AS updated_at
    FROM ranked WHERE rn = 1
),
merged AS (
    SELECT *, row_number() OVER (PARTITION BY seq, email
                                 ORDER BY signup_date ASC NULLS LAST,
                                          customer_id ASC NULLS LAST) AS email_rank
    FROM cleaned
),
states AS (SELECT * FROM merged WHERE email IS NULL OR email_rank = 1),
folded AS (
    SELECT *,
        max(updated_at) OVER (PARTITION BY customer_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
        row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS k
    FROM states
),
opened AS (SELECT * FROM folded WHERE k = 1 OR updated_at > prev_max)
SELECT customer_id, first_name, last_name, email, country, signup_date, updated_at,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY seq) AS valid_to
FROM opened

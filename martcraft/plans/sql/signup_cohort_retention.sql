WITH lines AS (SELECT * FROM completed_lines WHERE NOT is_orphan_order),
cohorts AS (SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month
            FROM stg_customers),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, date_trunc('month', l.order_date)::DATE) AS INTEGER)
           AS month_offset,
       count(DISTINCT l.customer_id) AS active_customers, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.cents) AS DOUBLE) / 100.0 AS revenue_usd, s.cohort_size
FROM lines l JOIN cohorts c ON l.customer_id = c.customer_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, s.cohort_size

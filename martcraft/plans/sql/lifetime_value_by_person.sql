-- Value per person over int_order_lines: accounts reachable through any shared email (DuckDB).
WITH RECURSIVE emails AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(email)), '') AS email FROM raw_customers
),
neighbours AS (
    SELECT DISTINCT a.customer_id AS account, b.customer_id AS other
    FROM emails a JOIN emails b ON a.email = b.email
),
reachable(account, other) AS (
    SELECT customer_id, customer_id FROM emails
    UNION
    SELECT r.account, n.other FROM reachable r JOIN neighbours n ON n.account = r.other
),
people AS (SELECT account, min(other) AS person_id FROM reachable GROUP BY account)
SELECT p.person_id,
       (SELECT count(*) FROM people q WHERE q.person_id = p.person_id) AS accounts,
       min(l.order_date) AS first_order_date, max(l.order_date) AS last_order_date,
       count(DISTINCT l.order_id) AS total_orders,
       CAST(sum(l.cents) AS DOUBLE) / 100.0 AS lifetime_revenue_usd,
       CAST(sum(l.cents) FILTER (WHERE l.is_orphan_order) AS DOUBLE) / 100.0 AS recovered_revenue_usd
FROM completed_lines l JOIN people p ON l.customer_id = p.account
GROUP BY p.person_id

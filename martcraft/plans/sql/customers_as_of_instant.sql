SELECT customer_id, first_name, last_name, email, country, signup_date, updated_at, valid_from
FROM customer_history
WHERE valid_from <= TIMESTAMP '2025-12-31 23:59:59'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-12-31 23:59:59')

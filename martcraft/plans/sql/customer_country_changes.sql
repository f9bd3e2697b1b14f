SELECT customer_id, from_country, to_country, changed_at FROM (
    SELECT customer_id, lag(country) OVER (PARTITION BY customer_id ORDER BY valid_from) AS from_country,
           country AS to_country, valid_from AS changed_at,
           row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS k
    FROM customer_history
) WHERE k > 1 AND from_country IS DISTINCT FROM to_country

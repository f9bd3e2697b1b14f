WITH h AS (
    SELECT *,
        count(*) FILTER (WHERE valid_to IS NULL) OVER (PARTITION BY customer_id) AS open_count,
        lag(valid_to) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev_to,
        row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS k
    FROM customer_history
)
SELECT customer_id, 'multiple_open' AS problem, valid_from FROM h
WHERE valid_to IS NULL AND open_count > 1
UNION ALL
SELECT customer_id, 'reversed', valid_from FROM h WHERE valid_to IS NOT NULL AND NOT valid_to > valid_from
UNION ALL
SELECT customer_id, 'overlap', valid_from FROM h
WHERE k > 1 AND (prev_to IS NULL OR valid_from < prev_to)

WITH h AS (SELECT * FROM customer_history WHERE valid_to IS NULL)
SELECT coalesce(h.customer_id, c.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'history_only'
            WHEN h.customer_id IS NULL THEN 'current_only' ELSE 'both' END AS side,
       h.country AS history_country, c.country AS current_country,
       h.updated_at AS history_updated_at, c.updated_at AS current_updated_at
FROM h FULL OUTER JOIN stg_customers c ON h.customer_id = c.customer_id
WHERE h.customer_id IS NULL OR c.customer_id IS NULL
   OR h.first_name IS DISTINCT FROM c.first_name OR h.last_name IS DISTINCT FROM c.last_name
   OR h.email IS DISTINCT FROM c.email OR h.country IS DISTINCT FROM c.country
   OR h.updated_at IS DISTINCT FROM c.updated_at

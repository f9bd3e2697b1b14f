SELECT 'currency' AS column_name, currency AS value, count(*) AS n
FROM stg_orders WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP')
GROUP BY currency
UNION ALL
SELECT 'status', status, count(*)
FROM stg_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'refunded', 'pending')
GROUP BY status

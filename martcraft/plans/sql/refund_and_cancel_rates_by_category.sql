WITH c AS (
    SELECT coalesce(product_category, 'Unknown product') AS category,
           count(*) FILTER (WHERE status = 'completed') AS completed_lines,
           count(*) FILTER (WHERE status = 'cancelled') AS cancelled_lines,
           count(*) FILTER (WHERE status = 'refunded') AS refunded_lines,
           sum(CAST(round(line_revenue_usd * 100) AS BIGINT)) FILTER (WHERE status = 'refunded')
               AS refunded_cents
    FROM int_order_lines WHERE status IN ('completed', 'cancelled', 'refunded')
    GROUP BY 1
)
SELECT category, completed_lines, cancelled_lines, refunded_lines,
       CASE WHEN completed_lines + refunded_lines > 0
            THEN CAST(refunded_lines AS DOUBLE) / (completed_lines + refunded_lines) END AS refund_rate,
       CAST(cancelled_lines AS DOUBLE) / (completed_lines + cancelled_lines + refunded_lines)
           AS cancel_rate,
       CAST(refunded_cents AS DOUBLE) / 100.0 AS refunded_revenue_usd
FROM c

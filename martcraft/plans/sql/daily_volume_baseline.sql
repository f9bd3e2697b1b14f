WITH days AS (SELECT order_date AS date_day, count(*) AS order_lines FROM completed_lines GROUP BY 1),
base AS (
    SELECT d.date_day, d.order_lines,
           (SELECT avg(p.order_lines) FROM days p
            WHERE p.date_day BETWEEN d.date_day - 28 AND d.date_day - 1)::DOUBLE AS trailing_avg
    FROM days d
)
SELECT date_day, order_lines, trailing_avg, order_lines / trailing_avg AS ratio,
       CASE WHEN trailing_avg IS NOT NULL
            THEN order_lines / trailing_avg BETWEEN 0.5 AND 2.0 END AS within_bounds
FROM base

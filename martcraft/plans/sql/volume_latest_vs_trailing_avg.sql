WITH days AS (SELECT order_date AS date_day, count(*) AS n FROM completed_lines GROUP BY 1),
latest AS (SELECT max(date_day) AS l FROM days)
SELECT (SELECT n FROM days, latest WHERE date_day = l)
       / (SELECT avg(n) FROM days, latest WHERE date_day BETWEEN l - 28 AND l - 1)::DOUBLE
           AS metric_value,
       'latest day vs trailing 28-day avg order-line count' AS detail

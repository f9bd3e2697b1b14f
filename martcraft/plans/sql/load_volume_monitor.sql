WITH loads AS (
    SELECT loaded_at, count(*) AS raw_rows, count(DISTINCT order_line_id) AS distinct_lines,
           count(*) FILTER (WHERE loaded_at::DATE - event_time::DATE >= 2) AS late_rows
    FROM raw_parsed GROUP BY loaded_at
)
SELECT loaded_at, raw_rows, distinct_lines, late_rows,
       avg(raw_rows) OVER (ORDER BY loaded_at ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)::DOUBLE
           AS trailing_avg,
       raw_rows / avg(raw_rows) OVER (ORDER BY loaded_at ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
           AS ratio
FROM loads

WITH r AS (
    SELECT event_time::DATE AS event_date, loaded_at::DATE - event_time::DATE AS delay_days
    FROM raw_parsed WHERE event_time IS NOT NULL
)
SELECT event_date, count(*) AS row_count,
       count(*) FILTER (WHERE delay_days <= 1) AS on_time_rows,
       count(*) FILTER (WHERE delay_days >= 2) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       (count(*) FILTER (WHERE delay_days >= 2))::DOUBLE / count(*) AS share_late
FROM r GROUP BY event_date

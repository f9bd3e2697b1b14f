SELECT month_end,
       CASE WHEN days_since_last_order <= 90 THEN 'active'
            WHEN days_since_last_order <= 180 THEN 'lapsing' ELSE 'churned' END AS segment,
       count(*) AS customers, round(sum(lifetime_revenue_usd), 2) AS lifetime_revenue_usd
FROM clv_history GROUP BY 1, 2

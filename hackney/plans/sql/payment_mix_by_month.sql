SELECT year, month, payment_type, total_trips, total_revenue,
       CAST(CAST((2 * 10000 * total_trips + sum(total_trips) OVER (PARTITION BY year, month))
                 // (2 * sum(total_trips) OVER (PARTITION BY year, month)) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS trip_share_pct
FROM (
    SELECT d.year, d.month, p.payment_type, count(*) AS total_trips, CAST(round(sum(f.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue
    FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
    JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key
    WHERE d.year = 2021
    GROUP BY 1, 2, 3
)
ORDER BY month, total_trips DESC, payment_type

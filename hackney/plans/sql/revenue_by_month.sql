SELECT d.year, d.month, CAST(round(sum(f.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
WHERE d.year = 2021
GROUP BY d.year, d.month
ORDER BY d.month

SELECT d.year, d.month, count(*) AS total_trips
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
GROUP BY d.year, d.month
ORDER BY d.year, d.month

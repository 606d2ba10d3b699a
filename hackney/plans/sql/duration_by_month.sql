SELECT d.year, d.month, CAST(round(CAST(avg(f.trip_duration_min) AS DECIMAL(28,10)), 2) AS DECIMAL(38,2)) AS avg_trip_duration_min
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
WHERE d.year = 2021
GROUP BY d.year, d.month
ORDER BY d.month

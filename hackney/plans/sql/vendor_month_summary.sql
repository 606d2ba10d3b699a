SELECT d.year, d.month, v.vendor_id, count(*) AS total_trips,
       CAST(round(sum(f.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(CAST(sign(sum(f.distance_e4)) * ((2 * abs(sum(f.distance_e4)) + 100 * count(f.distance_e4)) // (200 * nullif(count(f.distance_e4), 0))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_trip_distance
FROM fact_x f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_vendor v ON f.vendor_key = v.vendor_key
WHERE d.year = 2021
GROUP BY 1, 2, 3
ORDER BY 2, 3

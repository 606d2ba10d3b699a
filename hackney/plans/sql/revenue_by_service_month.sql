SELECT d.year, d.month, s.service_type, CAST(round(sum(f.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_service_type s ON f.service_type_key = s.service_type_key
WHERE d.year = 2021
GROUP BY d.year, d.month, s.service_type
ORDER BY d.month, s.service_type

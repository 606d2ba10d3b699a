SELECT s.service_type,
       CAST(dayofweek(f.pickup_at) AS INTEGER) AS day_of_week_num,
       dayname(f.pickup_at) AS day_name,
       CAST(hour(f.pickup_at) AS INTEGER) AS pickup_hour,
       count(*) AS total_trips
FROM fact f
JOIN dim_service_type s ON f.service_type_key = s.service_type_key
WHERE f.pickup_at >= TIMESTAMP '2021-01-01 00:00:00' AND f.pickup_at < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 4

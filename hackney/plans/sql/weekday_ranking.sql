SELECT CAST(dayofweek(f.pickup_at) AS INTEGER) AS day_of_week_num,
       dayname(f.pickup_at) AS day_name,
       count(*) AS total_trips,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS ranking
FROM fact f
WHERE f.pickup_at >= TIMESTAMP '2021-01-01 00:00:00' AND f.pickup_at < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY 1, 2
ORDER BY ranking, day_of_week_num

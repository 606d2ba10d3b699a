SELECT day_of_week_num, day_name, pickup_hour, total_trips, ranking
FROM (
    SELECT day_of_week_num, day_name, pickup_hour, total_trips,
           CAST(row_number() OVER (PARTITION BY day_of_week_num ORDER BY total_trips DESC, pickup_hour) AS INTEGER) AS ranking
    FROM (
        SELECT CAST(dayofweek(f.pickup_at) AS INTEGER) AS day_of_week_num,
               dayname(f.pickup_at) AS day_name,
               CAST(hour(f.pickup_at) AS INTEGER) AS pickup_hour,
               count(*) AS total_trips
        FROM fact f
        WHERE f.pickup_at >= TIMESTAMP '2021-01-01 00:00:00' AND f.pickup_at < TIMESTAMP '2022-01-01 00:00:00'
        GROUP BY 1, 2, 3
    )
)
WHERE ranking <= 5
ORDER BY day_of_week_num, ranking

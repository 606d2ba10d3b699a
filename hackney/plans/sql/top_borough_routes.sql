SELECT zp.borough AS pickup_borough, zd.borough AS dropoff_borough, count(*) AS total_trips
FROM fact f
JOIN dim_zone zp ON f.pu_location_key = zp.zone_key
JOIN dim_zone zd ON f.do_location_key = zd.zone_key
WHERE f.pickup_at >= TIMESTAMP '2021-01-01 00:00:00' AND f.pickup_at < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY 1, 2
ORDER BY total_trips DESC, pickup_borough ASC NULLS LAST, dropoff_borough ASC NULLS LAST
LIMIT 10

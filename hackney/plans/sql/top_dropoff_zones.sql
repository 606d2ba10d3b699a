SELECT z.zone AS dropoff_zone, z.borough, count(*) AS total_trips
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_zone z ON f.do_location_key = z.zone_key
WHERE d.year = 2021
GROUP BY z.zone, z.borough
ORDER BY total_trips DESC, dropoff_zone ASC NULLS LAST, borough ASC NULLS LAST
LIMIT 10

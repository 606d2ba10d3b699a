SELECT d.year, d.month, zp.borough AS pickup_borough, zd.borough AS dropoff_borough,
       count(*) AS total_trips, CAST(round(sum(f.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_zone zp ON f.pu_location_key = zp.zone_key
JOIN dim_zone zd ON f.do_location_key = zd.zone_key
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 3 NULLS LAST, 4 NULLS LAST

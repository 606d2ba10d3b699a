SELECT d.year, d.month, z.borough, count(*) AS total_trips,
       CAST(round(sum(f.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(CAST(sign(sum(tip_ratio_e20)) * ((2 * abs(sum(tip_ratio_e20)) + count(tip_ratio_e20) * CAST('10000000000000000' AS HUGEINT)) // (2 * nullif(count(tip_ratio_e20), 0) * CAST('10000000000000000' AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_tip_pct,
       CAST(round(CAST(avg(f.trip_duration_min) AS DECIMAL(28,10)), 2) AS DECIMAL(38,2)) AS avg_trip_duration_min,
       CAST(CAST(sign(sum(f.distance_e4)) * ((2 * abs(sum(f.distance_e4)) + 100 * count(f.distance_e4)) // (200 * nullif(count(f.distance_e4), 0))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_trip_distance
FROM fact_x f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_zone z ON f.pu_location_key = z.zone_key
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3 NULLS LAST

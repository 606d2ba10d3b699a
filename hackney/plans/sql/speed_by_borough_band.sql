SELECT z.borough, CASE WHEN hour(f.pickup_at) BETWEEN 0 AND 5 THEN 'madrugada' WHEN hour(f.pickup_at) BETWEEN 6 AND 11 THEN 'manana' WHEN hour(f.pickup_at) BETWEEN 12 AND 17 THEN 'tarde' ELSE 'noche' END AS time_band,
       CAST(round(CAST(avg(CAST(f.trip_distance AS DOUBLE) / (f.trip_duration_min / CAST(60.0 AS DOUBLE))) AS DECIMAL(28,10)), 2) AS DECIMAL(38,2)) AS avg_mph
FROM fact f
JOIN dim_zone z ON f.pu_location_key = z.zone_key
WHERE f.pickup_at >= TIMESTAMP '2021-01-01 00:00:00' AND f.pickup_at < TIMESTAMP '2022-01-01 00:00:00' AND f.trip_duration_min > 0
GROUP BY 1, 2
ORDER BY z.borough ASC NULLS LAST, time_band

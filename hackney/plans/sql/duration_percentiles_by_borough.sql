SELECT z.borough,
       CAST(round(CAST(quantile_cont(f.trip_duration_min, 0.5) AS DECIMAL(28,10)), 2) AS DECIMAL(38,2)) AS p50_duration_min,
       CAST(round(CAST(quantile_cont(f.trip_duration_min, 0.9) AS DECIMAL(28,10)), 2) AS DECIMAL(38,2)) AS p90_duration_min
FROM fact f
JOIN dim_zone z ON f.pu_location_key = z.zone_key
WHERE f.pickup_at >= TIMESTAMP '2021-01-01 00:00:00' AND f.pickup_at < TIMESTAMP '2022-01-01 00:00:00' AND f.trip_duration_min IS NOT NULL
GROUP BY z.borough
ORDER BY p90_duration_min DESC NULLS FIRST, z.borough ASC NULLS LAST

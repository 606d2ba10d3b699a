SELECT s.pu_location_id, s.do_location_id, count(*) AS trips,
       CAST(round(CAST(quantile_cont(s.trip_duration_min, 0.5) AS DECIMAL(28,10)), 2) AS DECIMAL(38,2)) AS p50_duration_min,
       CAST(round(CAST(quantile_cont(s.trip_duration_min, 0.9) AS DECIMAL(28,10)), 2) AS DECIMAL(38,2)) AS p90_duration_min
FROM silver s
WHERE s.pickup_at >= TIMESTAMP '2021-01-01 00:00:00' AND s.pickup_at < TIMESTAMP '2022-01-01 00:00:00'
  AND s.trip_duration_min IS NOT NULL
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST

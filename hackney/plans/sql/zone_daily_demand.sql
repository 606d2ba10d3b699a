SELECT s.pu_location_id, CAST(s.pickup_at AS DATE) AS pickup_date, count(*) AS total_trips,
       CAST(round(sum(s.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(round(CAST(avg(s.trip_duration_min) AS DECIMAL(28,10)), 2) AS DECIMAL(38,2)) AS avg_trip_duration_min
FROM silver s
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2

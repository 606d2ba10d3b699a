SELECT r.service_type, r.source_month, r.raw_rows, r.rejected_rows, r.silver_rows,
       coalesce(x.fact_rows, 0) AS fact_rows, coalesce(x.unknown_pickup_zone_rows, 0) AS unknown_pickup_zone_rows
FROM (
    SELECT service_type, source_month, count(*) AS raw_rows,
           count(*) FILTER (WHERE NOT coalesce(pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND dropoff_at >= pickup_at
                                     AND (trip_distance IS NULL OR trip_distance >= 0)
                                     AND (total_amount IS NULL OR total_amount >= 0), false)) AS rejected_rows,
           count(*) FILTER (WHERE pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND dropoff_at >= pickup_at
                                  AND (trip_distance IS NULL OR trip_distance >= 0)
                                  AND (total_amount IS NULL OR total_amount >= 0)) AS silver_rows
    FROM timed
    GROUP BY 1, 2
) r
LEFT JOIN (
    SELECT s.service_type, f.source_month, count(*) AS fact_rows,
           count(*) FILTER (WHERE f.pu_location_key IS NULL) AS unknown_pickup_zone_rows
    FROM fact f
    LEFT JOIN dim_service_type s ON f.service_type_key = s.service_type_key
    GROUP BY 1, 2
) x ON r.service_type = x.service_type AND r.source_month = x.source_month
ORDER BY 1, 2

SELECT service_type, source_month, pickup_at, dropoff_at, pulocationid, dolocationid, trip_distance, total_amount,
       list_sort(list_filter([
           CASE WHEN pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND dropoff_at < pickup_at THEN 'dropoff_before_pickup' END,
           CASE WHEN dropoff_at IS NULL THEN 'missing_dropoff' END,
           CASE WHEN pickup_at IS NULL THEN 'missing_pickup' END,
           CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
           CASE WHEN total_amount < 0 THEN 'negative_total' END
       ], lambda x: x IS NOT NULL)) AS reasons
FROM timed
WHERE NOT coalesce(pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND dropoff_at >= pickup_at
                   AND (trip_distance IS NULL OR trip_distance >= 0)
                   AND (total_amount IS NULL OR total_amount >= 0), false)

SELECT service_type, source_month, strftime(pickup_at, '%Y-%m') AS pickup_month,
       count(*) AS trips, min(pickup_at) AS earliest_pickup, max(pickup_at) AS latest_pickup
FROM silver
WHERE strftime(pickup_at, '%Y-%m') <> source_month
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3

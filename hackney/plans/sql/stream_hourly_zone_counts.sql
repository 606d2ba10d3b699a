SELECT date_trunc('hour', pickup_at) AS window_start,
       date_trunc('hour', pickup_at) + INTERVAL 1 HOUR AS window_end,
       pu_location_id,
       count(*) AS trips
FROM silver
GROUP BY 1, 2, 3

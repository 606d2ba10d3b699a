SELECT table_name, column_name, check_name, failures, failures = 0 AS passed
FROM (
    SELECT 'dim_service_type' AS table_name, 'service_type_key' AS column_name, 'not_null' AS check_name,
           (SELECT count(*) FROM dim_service_type WHERE service_type_key IS NULL) AS failures
    UNION ALL SELECT 'dim_service_type', 'service_type_key', 'unique',
           (SELECT count(*) FROM (SELECT service_type_key FROM dim_service_type WHERE service_type_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_service_type', 'service_type', 'not_null',
           (SELECT count(*) FROM dim_service_type WHERE service_type IS NULL)
    UNION ALL SELECT 'dim_service_type', 'service_type', 'unique',
           (SELECT count(*) FROM (SELECT service_type FROM dim_service_type WHERE service_type IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_zone', 'zone_key', 'not_null',
           (SELECT count(*) FROM dim_zone WHERE zone_key IS NULL)
    UNION ALL SELECT 'dim_zone', 'zone_key', 'unique',
           (SELECT count(*) FROM (SELECT zone_key FROM dim_zone WHERE zone_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'date_key', 'not_null',
           (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
    UNION ALL SELECT 'dim_date', 'date_key', 'unique',
           (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fact_trips', 'trip_fact_key', 'not_null',
           (SELECT count(*) FROM fact WHERE trip_fact_key IS NULL)
    UNION ALL SELECT 'fact_trips', 'trip_fact_key', 'unique',
           (SELECT count(*) FROM (SELECT trip_fact_key FROM fact WHERE trip_fact_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fact_trips', 'service_type_key', 'not_null',
           (SELECT count(*) FROM fact WHERE service_type_key IS NULL)
    UNION ALL SELECT 'fact_trips', 'pickup_date_key', 'not_null',
           (SELECT count(*) FROM fact WHERE pickup_date_key IS NULL)
    UNION ALL SELECT 'fact_trips', 'service_type_key', 'relationships',
           (SELECT count(*) FROM fact f WHERE f.service_type_key IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim_service_type s WHERE s.service_type_key = f.service_type_key))
    UNION ALL SELECT 'fact_trips', 'pickup_date_key', 'relationships',
           (SELECT count(*) FROM fact f WHERE f.pickup_date_key IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.pickup_date_key))
    UNION ALL SELECT 'fact_trips', 'pu_location_key', 'relationships',
           (SELECT count(*) FROM fact f WHERE f.pu_location_key IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim_zone z WHERE z.zone_key = f.pu_location_key))
    UNION ALL SELECT 'fact_trips', 'do_location_key', 'relationships',
           (SELECT count(*) FROM fact f WHERE f.do_location_key IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim_zone z WHERE z.zone_key = f.do_location_key))
)
ORDER BY 1, 2, 3

SELECT role, location_id, count(*) AS trips
FROM (
    SELECT 'pickup' AS role, s.pu_location_id AS location_id
    FROM silver s
    WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.location_id = s.pu_location_id)
    UNION ALL
    SELECT 'dropoff', s.do_location_id
    FROM silver s
    WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.location_id = s.do_location_id)
)
GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST

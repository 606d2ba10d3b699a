SELECT year, month, borough, total_trips, ranking
FROM (
    SELECT d.year, d.month, z.borough, count(*) AS total_trips,
           CAST(row_number() OVER (PARTITION BY d.year, d.month ORDER BY count(*) DESC, z.borough ASC NULLS LAST) AS INTEGER) AS ranking
    FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
    JOIN dim_zone z ON f.pu_location_key = z.zone_key
    WHERE d.year = 2021
    GROUP BY d.year, d.month, z.borough
)
WHERE ranking <= 5
ORDER BY month, ranking

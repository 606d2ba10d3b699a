SELECT z.zone AS pickup_zone, z.borough, CAST(round(sum(f.total_amount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_zone z ON f.pu_location_key = z.zone_key
WHERE d.year = 2021
GROUP BY z.zone, z.borough
ORDER BY total_revenue DESC NULLS FIRST, pickup_zone ASC NULLS LAST, borough ASC NULLS LAST
LIMIT 10

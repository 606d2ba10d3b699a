SELECT d.year, d.month, z.borough, CAST(CAST(sign(sum(tip_ratio_e20)) * ((2 * abs(sum(tip_ratio_e20)) + count(tip_ratio_e20) * CAST('10000000000000000' AS HUGEINT)) // (2 * nullif(count(tip_ratio_e20), 0) * CAST('10000000000000000' AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS avg_tip_pct
FROM fact_x f JOIN dim_date d ON f.pickup_date_key = d.date_key
JOIN dim_zone z ON f.pu_location_key = z.zone_key
WHERE d.year = 2021
GROUP BY d.year, d.month, z.borough
ORDER BY d.month, avg_tip_pct DESC NULLS FIRST, z.borough ASC NULLS LAST

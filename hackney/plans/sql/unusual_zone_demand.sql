, hourly AS (
    SELECT pu_location_id, date_trunc('hour', pickup_at) AS hour_start, count(*) AS n
    FROM silver
    WHERE pu_location_id IS NOT NULL
    GROUP BY 1, 2
),
span AS (
    SELECT CAST(min(source_month) || '-01' AS TIMESTAMP) AS first_hour,
           CAST(max(source_month) || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 1 HOUR AS last_hour
    FROM silver
    WHERE pu_location_id IS NOT NULL
),
grid AS (
    SELECT z.pu_location_id, h.hour_start, coalesce(c.n, 0) AS n
    FROM (SELECT DISTINCT pu_location_id FROM hourly) z
    CROSS JOIN (SELECT unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour_start FROM span) h
    LEFT JOIN hourly c ON c.pu_location_id = z.pu_location_id AND c.hour_start = h.hour_start
),
compared AS (
    SELECT g.pu_location_id, g.hour_start, any_value(g.n) AS pickups,
           CAST(median(o.n) AS DOUBLE) AS expected_pickups, CAST(mad(CAST(o.n AS DOUBLE)) AS DOUBLE) AS deviation
    FROM grid g
    CROSS JOIN (SELECT unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS weeks) w
    JOIN grid o ON o.pu_location_id = g.pu_location_id AND o.hour_start = g.hour_start + to_days(CAST(7 * w.weeks AS INTEGER))
    GROUP BY 1, 2
)
SELECT pu_location_id, hour_start, pickups, expected_pickups,
       (pickups - expected_pickups) / greatest(1.0, sqrt(expected_pickups), 1.4826 * deviation) AS score
FROM compared
WHERE abs((pickups - expected_pickups) / greatest(1.0, sqrt(expected_pickups), 1.4826 * deviation)) >= 4

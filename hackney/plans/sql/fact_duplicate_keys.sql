SELECT trip_fact_key, count(*) AS rows
FROM fact
GROUP BY trip_fact_key
HAVING count(*) > 1
ORDER BY rows DESC, trip_fact_key

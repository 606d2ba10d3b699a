-- after re-delivery
SELECT source_month, service_type, count(*) AS row_count, max(ingest_ts) AS last_ingest_ts
FROM bronze
GROUP BY 1, 2
ORDER BY 1, 2

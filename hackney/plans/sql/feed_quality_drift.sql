SELECT service_type, source_month, field, null_pct,
       CASE WHEN follows THEN last_null END AS previous_null_pct,
       negative_pct,
       CASE WHEN follows THEN last_negative END AS previous_negative_pct,
       coalesce(follows AND greatest(abs(null_pct - last_null), abs(negative_pct - last_negative)) > 5.0, false) AS flagged
FROM (
    SELECT *,
           lag(null_pct) OVER w AS last_null,
           lag(negative_pct) OVER w AS last_negative,
           lag(source_month) OVER w = strftime(CAST(source_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS follows
    FROM (
        SELECT service_type, source_month, field,
               CAST(CAST((2 * 10000 * null_rows + rows) // (2 * rows) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS null_pct,
               CAST(CAST((2 * 10000 * negative_rows + rows) // (2 * rows) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS negative_pct
        FROM (
            SELECT service_type, source_month, field, count(*) AS rows,
                   count(*) - count(value) AS null_rows,
                   count(*) FILTER (WHERE TRY_CAST(value AS DECIMAL(18,4)) < 0) AS negative_rows
            FROM (
                SELECT service_type, source_month, CAST(COLUMNS(* EXCLUDE (service_type, source_month, ingest_ts)) AS VARCHAR)
                FROM bronze
            ) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (service_type, source_month))))
            GROUP BY 1, 2, 3
        )
    )
    WINDOW w AS (PARTITION BY service_type, field ORDER BY source_month)
)
ORDER BY service_type, field, source_month

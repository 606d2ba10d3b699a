SELECT service_type, source_month, field, rows, null_rows, zero_rows, negative_rows,
       CAST(CAST((2 * 10000 * null_rows + rows) // (2 * rows) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS null_pct
FROM (
    SELECT service_type, source_month, field, count(*) AS rows,
           count(*) - count(value) AS null_rows,
           count(*) FILTER (WHERE TRY_CAST(value AS DECIMAL(18,4)) = 0) AS zero_rows,
           count(*) FILTER (WHERE TRY_CAST(value AS DECIMAL(18,4)) < 0) AS negative_rows
    FROM (
        SELECT service_type, source_month, CAST(COLUMNS(* EXCLUDE (service_type, source_month, ingest_ts)) AS VARCHAR)
        FROM bronze
    ) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (service_type, source_month))))
    GROUP BY 1, 2, 3
)
ORDER BY 1, 2, 3

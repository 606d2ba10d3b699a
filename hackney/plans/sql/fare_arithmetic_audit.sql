SELECT service_type, source_month,
       CAST(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
            + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
            + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(ehail_fee, 0)) AS DECIMAL(38, 4)) AS gap,
       count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38, 4)) AS billed
FROM silver
GROUP BY 1, 2, 3

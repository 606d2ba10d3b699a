bronze AS (
    SELECT * FROM delivered d
    WHERE NOT EXISTS (
        SELECT 1 FROM green_trips_reissue r
        WHERE d.service_type = 'green' AND d.source_month = CAST(r.feed_month AS VARCHAR)
    )
    UNION ALL
    SELECT
        'green',
        CAST(feed_month AS VARCHAR),
        TIMESTAMPTZ '2021-04-02 00:00:00+00',
        CAST(VendorID AS BIGINT),
        CAST(NULL AS TIMESTAMP),
        CAST(NULL AS TIMESTAMP),
        CAST(lpep_pickup_datetime AS TIMESTAMP),
        CAST(lpep_dropoff_datetime AS TIMESTAMP),
        CAST(NULL AS TIMESTAMP),
        CAST(NULL AS TIMESTAMP),
        CAST(passenger_count AS DECIMAL(18,4)),
        CAST(trip_distance AS DECIMAL(18,4)),
        CAST(RatecodeID AS DECIMAL(18,4)),
        CAST(store_and_fwd_flag AS VARCHAR),
        CAST(PULocationID AS BIGINT),
        CAST(DOLocationID AS BIGINT),
        CAST(payment_type AS DECIMAL(18,4)),
        CAST(fare_amount AS DECIMAL(18,4)),
        CAST(extra AS DECIMAL(18,4)),
        CAST(mta_tax AS DECIMAL(18,4)),
        CAST(tip_amount AS DECIMAL(18,4)),
        CAST(tolls_amount AS DECIMAL(18,4)),
        CAST(improvement_surcharge AS DECIMAL(18,4)),
        CAST(total_amount AS DECIMAL(18,4)),
        CAST(congestion_surcharge AS DECIMAL(18,4)),
        CAST(NULL AS DECIMAL(18,4)),
        CAST(ehail_fee AS DECIMAL(18,4)),
        CAST(trip_type AS DECIMAL(18,4))
    FROM green_trips_reissue
)
-- The raw, silver and gold relations over the delivered feed tables
-- (yellow_trips, green_trips, taxi_zones), written for DuckDB as common
-- table expressions.  Each query file appends its final SELECT to this
-- chain; the load instant matches the replay instant of hackney.runs.
-- The bronze CTE may be swapped for the one in reloaded_bronze.sql, which
-- replaces the green slices the re-delivery covers.
WITH delivered AS (
    SELECT
        'yellow' AS service_type,
        CAST(feed_month AS VARCHAR) AS source_month,
        TIMESTAMPTZ '2021-04-01 00:00:00+00' AS ingest_ts,
        CAST(VendorID AS BIGINT) AS vendorid,
        CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
        CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
        CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime,
        CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
        CAST(NULL AS TIMESTAMP) AS pickup_datetime,
        CAST(NULL AS TIMESTAMP) AS dropoff_datetime,
        CAST(passenger_count AS DECIMAL(18,4)) AS passenger_count,
        CAST(trip_distance AS DECIMAL(18,4)) AS trip_distance,
        CAST(RatecodeID AS DECIMAL(18,4)) AS ratecodeid,
        CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
        CAST(PULocationID AS BIGINT) AS pulocationid,
        CAST(DOLocationID AS BIGINT) AS dolocationid,
        CAST(payment_type AS DECIMAL(18,4)) AS payment_type,
        CAST(fare_amount AS DECIMAL(18,4)) AS fare_amount,
        CAST(extra AS DECIMAL(18,4)) AS extra,
        CAST(mta_tax AS DECIMAL(18,4)) AS mta_tax,
        CAST(tip_amount AS DECIMAL(18,4)) AS tip_amount,
        CAST(tolls_amount AS DECIMAL(18,4)) AS tolls_amount,
        CAST(improvement_surcharge AS DECIMAL(18,4)) AS improvement_surcharge,
        CAST(total_amount AS DECIMAL(18,4)) AS total_amount,
        CAST(congestion_surcharge AS DECIMAL(18,4)) AS congestion_surcharge,
        CAST(Airport_fee AS DECIMAL(18,4)) AS airport_fee,
        CAST(NULL AS DECIMAL(18,4)) AS ehail_fee,
        CAST(NULL AS DECIMAL(18,4)) AS trip_type
    FROM yellow_trips
    UNION ALL
    SELECT
        'green',
        CAST(feed_month AS VARCHAR),
        TIMESTAMPTZ '2021-04-01 00:00:00+00',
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
    FROM green_trips
),
bronze AS (
    SELECT * FROM delivered
),
timed AS (
    SELECT
        *,
        coalesce(pickup_datetime, tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_at,
        coalesce(dropoff_datetime, tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_at
    FROM bronze
),
silver AS (
    SELECT
        service_type,
        source_month,
        ingest_ts,
        CAST(vendorid AS INTEGER) AS vendor_id,
        pickup_at,
        dropoff_at,
        passenger_count,
        trip_distance,
        ratecodeid AS rate_code_id,
        store_and_fwd_flag,
        CAST(pulocationid AS INTEGER) AS pu_location_id,
        CAST(dolocationid AS INTEGER) AS do_location_id,
        payment_type,
        fare_amount,
        extra,
        mta_tax,
        tip_amount,
        tolls_amount,
        improvement_surcharge,
        total_amount,
        congestion_surcharge,
        airport_fee,
        ehail_fee,
        trip_type,
        CAST(epoch_us(dropoff_at) - epoch_us(pickup_at) AS DOUBLE) / CAST(60000000.0 AS DOUBLE) AS trip_duration_min
    FROM timed
    WHERE pickup_at IS NOT NULL
      AND dropoff_at IS NOT NULL
      AND dropoff_at >= pickup_at
      AND (trip_distance IS NULL OR trip_distance >= 0)
      AND (total_amount IS NULL OR total_amount >= 0)
),
zones AS (
    SELECT
        CAST(LocationID AS INTEGER) AS location_id,
        CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS borough,
        CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS zone,
        CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone
    FROM taxi_zones
),
enriched AS (
    SELECT
        s.*,
        zp.borough AS pu_borough,
        zp.zone AS pu_zone,
        zp.service_zone AS pu_service_zone,
        zd.borough AS do_borough,
        zd.zone AS do_zone,
        zd.service_zone AS do_service_zone
    FROM silver s
    LEFT JOIN zones zp ON s.pu_location_id = zp.location_id
    LEFT JOIN zones zd ON s.do_location_id = zd.location_id
),
labeled AS (
    SELECT
        *,
        CASE
            WHEN payment_type IS NULL THEN 'unknown'
            WHEN lower(trim(regexp_replace(regexp_replace(CAST(payment_type AS VARCHAR), '0+$', ''), '\.$', ''))) IN ('1', 'credit card') THEN 'card'
            WHEN lower(trim(regexp_replace(regexp_replace(CAST(payment_type AS VARCHAR), '0+$', ''), '\.$', ''))) IN ('2', 'cash') THEN 'cash'
            WHEN lower(trim(regexp_replace(regexp_replace(CAST(payment_type AS VARCHAR), '0+$', ''), '\.$', ''))) IN ('3', 'no charge') THEN 'no_charge'
            WHEN lower(trim(regexp_replace(regexp_replace(CAST(payment_type AS VARCHAR), '0+$', ''), '\.$', ''))) IN ('4', 'dispute') THEN 'dispute'
            WHEN lower(trim(regexp_replace(regexp_replace(CAST(payment_type AS VARCHAR), '0+$', ''), '\.$', ''))) IN ('5', 'unknown') THEN 'unknown'
            WHEN lower(trim(regexp_replace(regexp_replace(CAST(payment_type AS VARCHAR), '0+$', ''), '\.$', ''))) IN ('6', 'voided trip') THEN 'voided_trip'
            ELSE 'other'
        END AS payment_label,
        coalesce(CAST(vendor_id AS VARCHAR), 'unknown') AS vendor_text
    FROM enriched
),
dim_date AS (
    SELECT
        CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_key,
        date_day,
        CAST(year(date_day) AS INTEGER) AS year,
        CAST(month(date_day) AS INTEGER) AS month,
        CAST(day(date_day) AS INTEGER) AS day,
        CAST(dayofweek(date_day) AS INTEGER) AS day_of_week
    FROM (SELECT DISTINCT CAST(pickup_at AS DATE) AS date_day FROM enriched)
),
dim_service_type AS (
    SELECT CAST(row_number() OVER (ORDER BY service_type) AS BIGINT) AS service_type_key, service_type
    FROM (
        SELECT DISTINCT lower(trim(service_type)) AS service_type
        FROM silver
        WHERE service_type IS NOT NULL AND trim(service_type) <> ''
    )
),
dim_payment_type AS (
    SELECT md5(payment_label) AS payment_type_key, payment_label AS payment_type
    FROM (SELECT DISTINCT payment_label FROM labeled)
),
dim_vendor AS (
    SELECT md5(vendor_text) AS vendor_key, vendor_text AS vendor_id
    FROM (SELECT DISTINCT vendor_text FROM labeled)
),
dim_zone AS (
    SELECT md5(CAST(location_id AS VARCHAR)) AS zone_key, location_id, borough, zone, service_zone
    FROM (SELECT DISTINCT * FROM zones)
),
fact AS (
    SELECT
        md5(concat_ws('|',
            coalesce(lower(trim(l.service_type)), ''),
            coalesce(l.source_month, ''),
            coalesce(strftime(l.pickup_at, '%Y-%m-%d %H:%M:%S'), ''),
            coalesce(strftime(l.dropoff_at, '%Y-%m-%d %H:%M:%S'), ''),
            coalesce(CAST(l.pu_location_id AS VARCHAR), ''),
            coalesce(CAST(l.do_location_id AS VARCHAR), ''),
            coalesce(CAST(l.vendor_id AS VARCHAR), ''),
            coalesce(regexp_replace(regexp_replace(CAST(l.payment_type AS VARCHAR), '0+$', ''), '\.$', ''), ''),
            coalesce(regexp_replace(regexp_replace(CAST(l.passenger_count AS VARCHAR), '0+$', ''), '\.$', ''), ''),
            coalesce(regexp_replace(regexp_replace(CAST(l.trip_distance AS VARCHAR), '0+$', ''), '\.$', ''), ''),
            coalesce(regexp_replace(regexp_replace(CAST(l.fare_amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
            coalesce(regexp_replace(regexp_replace(CAST(l.tip_amount AS VARCHAR), '0+$', ''), '\.$', ''), ''),
            coalesce(regexp_replace(regexp_replace(CAST(l.total_amount AS VARCHAR), '0+$', ''), '\.$', ''), '')
        )) AS trip_fact_key,
        st.service_type_key,
        pt.payment_type_key,
        v.vendor_key,
        d.date_key AS pickup_date_key,
        zp.zone_key AS pu_location_key,
        zd.zone_key AS do_location_key,
        l.source_month,
        l.ingest_ts,
        l.pickup_at,
        l.dropoff_at,
        l.passenger_count,
        l.trip_distance,
        l.trip_duration_min,
        l.fare_amount,
        l.extra,
        l.mta_tax,
        l.tip_amount,
        l.tolls_amount,
        l.total_amount
    FROM labeled l
    LEFT JOIN dim_service_type st ON lower(trim(l.service_type)) = st.service_type
    LEFT JOIN dim_payment_type pt ON l.payment_label = pt.payment_type
    LEFT JOIN dim_vendor v ON l.vendor_text = v.vendor_id
    LEFT JOIN dim_date d ON CAST(l.pickup_at AS DATE) = d.date_day
    LEFT JOIN dim_zone zp ON l.pu_location_id = zp.location_id
    LEFT JOIN dim_zone zd ON l.do_location_id = zd.location_id
),
-- Exact helpers: money and distance as integers of 1/10000, and each tip
-- ratio as an integer of 1e-20, so means round exactly.
fact_x AS (
    SELECT
        *,
        CAST(trip_distance * 10000 AS HUGEINT) AS distance_e4,
        CASE WHEN fare_amount <> 0 AND tip_amount IS NOT NULL
             THEN CAST(tip_amount * 10000 AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT)
                  // CAST(fare_amount * 10000 AS HUGEINT)
        END AS tip_ratio_e20
    FROM fact
)

-- Silver views over the stored raw tables, in Spark SQL.  They store no rows
-- and are re-planned on every read, so a reloaded raw slice shows up without
-- republishing.  {raw_trips} and {raw_zones} name the raw tables; {prefix}
-- is prepended to the view names; {zone_hint} is a broadcast hint for the
-- lookup, given when its size has been checked; {kind} says whether the
-- views last beyond the session.  The rows equal
-- hackney.plans.silver.
CREATE OR REPLACE {kind} {prefix}silver_trips AS
SELECT
    service_type,
    source_month,
    ingest_ts,
    CAST(vendorid AS INT) AS vendor_id,
    pickup_at,
    dropoff_at,
    passenger_count,
    trip_distance,
    ratecodeid AS rate_code_id,
    store_and_fwd_flag,
    CAST(pulocationid AS INT) AS pu_location_id,
    CAST(dolocationid AS INT) AS do_location_id,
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
    CAST(timestampdiff(MICROSECOND, pickup_at, dropoff_at) AS DOUBLE) / 60000000.0D AS trip_duration_min
FROM (
    SELECT
        *,
        coalesce(pickup_datetime, tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_at,
        coalesce(dropoff_datetime, tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_at
    FROM {raw_trips}
)
WHERE pickup_at IS NOT NULL
  AND dropoff_at IS NOT NULL
  AND dropoff_at >= pickup_at
  AND (trip_distance IS NULL OR trip_distance >= 0)
  AND (total_amount IS NULL OR total_amount >= 0);

CREATE OR REPLACE {kind} {prefix}silver_zones AS
SELECT CAST(locationid AS INT) AS location_id, borough, zone, service_zone
FROM {raw_zones};

CREATE OR REPLACE {kind} {prefix}silver_trips_enriched AS
SELECT {zone_hint}
    t.*,
    zp.borough AS pu_borough,
    zp.zone AS pu_zone,
    zp.service_zone AS pu_service_zone,
    zd.borough AS do_borough,
    zd.zone AS do_zone,
    zd.service_zone AS do_service_zone
FROM {prefix}silver_trips t
LEFT JOIN {prefix}silver_zones zp ON t.pu_location_id = zp.location_id
LEFT JOIN {prefix}silver_zones zd ON t.do_location_id = zd.location_id;

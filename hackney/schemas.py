"""Column layouts of the raw, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# The raw trip table: lineage first, then every column either feed may carry.
BRONZE_TRIPS = T.StructType(
    [
        T.StructField("service_type", T.StringType()),
        T.StructField("source_month", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("vendorid", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", MONEY),
        T.StructField("trip_distance", MONEY),
        T.StructField("ratecodeid", MONEY),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("payment_type", MONEY),
        T.StructField("fare_amount", MONEY),
        T.StructField("extra", MONEY),
        T.StructField("mta_tax", MONEY),
        T.StructField("tip_amount", MONEY),
        T.StructField("tolls_amount", MONEY),
        T.StructField("improvement_surcharge", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("congestion_surcharge", MONEY),
        T.StructField("airport_fee", MONEY),
        T.StructField("ehail_fee", MONEY),
        T.StructField("trip_type", MONEY),
    ]
)

LINEAGE_COLUMNS = ("service_type", "source_month", "ingest_ts")
SLICE_COLUMNS = ("source_month", "service_type")

# Feed spellings that differ from the target name after trimming and
# lowercasing; every other feed column already matches by normalized name.
FEED_ALIASES = {"vendor_id": "vendorid"}

# Services a trip feed may deliver.
SERVICES = ("yellow", "green")

# The raw zone lookup.
BRONZE_ZONES = T.StructType(
    [
        T.StructField("locationid", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Text tokens that a delimited-text reader treats as a missing value; the
# lookup file uses some of them for unknown names.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Bronze columns carried into silver under their own names, after the
# renamed and retyped ones.
SILVER_MONEY_COLUMNS = (
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
    "trip_type",
)

ZONE_TEXT_COLUMNS = ("borough", "zone", "service_zone")

FACT_COLUMNS = (
    "trip_fact_key",
    "service_type_key",
    "payment_type_key",
    "vendor_key",
    "pickup_date_key",
    "pu_location_key",
    "do_location_key",
    "source_month",
    "ingest_ts",
    "pickup_at",
    "dropoff_at",
    "passenger_count",
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Passenger-list columns kept by the numeric clean-up, with their types.
PASSENGER_NUMBERS = (
    ("Age", "double"),
    ("Fare", "double"),
    ("Parch", "int"),
    ("Pclass", "int"),
    ("SibSp", "int"),
    ("Survived", "int"),
)

# Gold tables as stored, in column order.
DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("date_day", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)
DIM_SERVICE_TYPE = T.StructType(
    [T.StructField("service_type_key", T.LongType()), T.StructField("service_type", T.StringType())]
)
DIM_PAYMENT_TYPE = T.StructType(
    [T.StructField("payment_type_key", T.StringType()), T.StructField("payment_type", T.StringType())]
)
DIM_VENDOR = T.StructType(
    [T.StructField("vendor_key", T.StringType()), T.StructField("vendor_id", T.StringType())]
)
DIM_ZONE = T.StructType(
    [
        T.StructField("zone_key", T.StringType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
FACT_TRIPS = T.StructType(
    [
        T.StructField("trip_fact_key", T.StringType()),
        T.StructField("service_type_key", T.LongType()),
        T.StructField("payment_type_key", T.StringType()),
        T.StructField("vendor_key", T.StringType()),
        T.StructField("pickup_date_key", T.IntegerType()),
        T.StructField("pu_location_key", T.StringType()),
        T.StructField("do_location_key", T.StringType()),
        T.StructField("source_month", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("pickup_at", T.TimestampNTZType()),
        T.StructField("dropoff_at", T.TimestampNTZType()),
        T.StructField("passenger_count", MONEY),
        T.StructField("trip_distance", MONEY),
        T.StructField("trip_duration_min", T.DoubleType()),
        T.StructField("fare_amount", MONEY),
        T.StructField("extra", MONEY),
        T.StructField("mta_tax", MONEY),
        T.StructField("tip_amount", MONEY),
        T.StructField("tolls_amount", MONEY),
        T.StructField("total_amount", MONEY),
    ]
)
# Dimension members seen per feed slice: the small summary the dimensions
# are rebuilt from without rescanning every trip.
TRIP_MEMBERS = T.StructType(
    [
        T.StructField("source_month", T.StringType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("date_day", T.DateType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("trips", T.LongType()),
    ]
)
GOLD_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_service_type": DIM_SERVICE_TYPE,
    "dim_payment_type": DIM_PAYMENT_TYPE,
    "dim_vendor": DIM_VENDOR,
    "dim_zone": DIM_ZONE,
    "fact_trips": FACT_TRIPS,
}

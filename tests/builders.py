"""Small feed batches built row by row for unit tests.

All trips, zones and passengers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hackney.operators.conform import conform_feed, union_feeds
from hackney.plans import gold as gold_models
from hackney.plans import silver as silver_models
from hackney.sources.feeds import clean_zone_lookup

LOAD_TS = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_month", T.StringType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)


def at(hh: int, mm: int = 0, ss: int = 0, day: int = 3, month: int = 1, year: int = 2021) -> dt.datetime:
    return dt.datetime(year, month, day, hh, mm, ss)


BASE_TRIP = {
    "feed_month": "2021-01",
    "VendorID": 1,
    "tpep_pickup_datetime": at(8),
    "tpep_dropoff_datetime": at(8, 30),
    "lpep_pickup_datetime": None,
    "lpep_dropoff_datetime": None,
    "pickup_datetime": None,
    "dropoff_datetime": None,
    "passenger_count": 1.0,
    "trip_distance": 5.0,
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1.0,
    "fare_amount": 20.0,
    "tip_amount": 4.0,
    "tolls_amount": 0.0,
    "total_amount": 25.5,
}


def trip(**changes) -> dict:
    row = dict(BASE_TRIP)
    row.update(changes)
    return row


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in FEED_SCHEMA.fields) for r in rows], FEED_SCHEMA)


def bronze(spark: SparkSession, yellow: list[dict], green: list[dict] | None = None) -> DataFrame:
    batches = [conform_feed(feed(spark, yellow), "yellow", LOAD_TS)]
    if green:
        batches.append(conform_feed(feed(spark, green), "green", LOAD_TS))
    return union_feeds(*batches)


ZONE_ROWS = [
    (1, "Alpha", "Harbor", "core"),
    (2, "Beta", "Market", "outer"),
    (3, "Alpha", "Harbor", "outer"),
    (4, None, None, None),
]


def zones(spark: SparkSession, rows=ZONE_ROWS) -> DataFrame:
    raw = spark.createDataFrame(rows, "LocationID long, Borough string, Zone string, service_zone string")
    return silver_models.silver_zones(clean_zone_lookup(raw))


def gold(spark: SparkSession, yellow: list[dict], green: list[dict] | None = None) -> gold_models.Gold:
    trips = silver_models.silver_trips(bronze(spark, yellow, green))
    return gold_models.build_gold(trips, zones(spark))

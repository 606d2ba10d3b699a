"""Silver models: typed, cleaned trips and zones, and trips with zone names.

All three are projections, filters and broadcast lookups over the raw
tables: no shuffle, so they are cheap to publish as views and to re-derive.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.expressions import duration_minutes, in_calendar_year
from hackney.operators.filters import rejection_reasons, valid_trip
from hackney.operators.joins import join_roles
from hackney.schemas import SILVER_MONEY_COLUMNS, ZONE_TEXT_COLUMNS


PICKUP_TIMES = ("pickup_datetime", "tpep_pickup_datetime", "lpep_pickup_datetime")


def raw_trips_around_year(bronze: DataFrame, year: int) -> DataFrame:
    """Raw trips with any pickup time in the year.

    The time of pickup is one of these, so every trip of the year is among them.
    Unlike a filter on the unified time, this one reaches the scan.
    """
    return bronze.where(reduce(or_, (in_calendar_year(c, year) for c in PICKUP_TIMES)))


def unified_times(bronze: DataFrame) -> DataFrame:
    """Add pickup_at and dropoff_at: generic, then yellow, then green time."""
    return bronze.withColumns(
        {
            "pickup_at": F.coalesce(*PICKUP_TIMES),
            "dropoff_at": F.coalesce(
                "dropoff_datetime", "tpep_dropoff_datetime", "lpep_dropoff_datetime"
            ),
        }
    )


def _silver_projection() -> list[F.Column]:
    return [
        F.col("service_type"),
        F.col("source_month"),
        F.col("ingest_ts"),
        F.col("vendorid").cast("int").alias("vendor_id"),
        F.col("pickup_at"),
        F.col("dropoff_at"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        F.col("ratecodeid").alias("rate_code_id"),
        F.col("store_and_fwd_flag"),
        F.col("pulocationid").cast("int").alias("pu_location_id"),
        F.col("dolocationid").cast("int").alias("do_location_id"),
        *[F.col(c) for c in SILVER_MONEY_COLUMNS],
        duration_minutes("pickup_at", "dropoff_at").alias("trip_duration_min"),
    ]


def silver_trips(bronze: DataFrame) -> DataFrame:
    """Valid trips with unified times and their duration; repeats kept."""
    return unified_times(bronze).where(valid_trip()).select(*_silver_projection())


def rejected_trips(bronze: DataFrame) -> DataFrame:
    """Raw trips that cleaning drops, each with the sorted rules it breaks."""
    return (
        unified_times(bronze)
        .where(~valid_trip())
        .select(
            "service_type",
            "source_month",
            "pickup_at",
            "dropoff_at",
            "pulocationid",
            "dolocationid",
            "trip_distance",
            "total_amount",
            rejection_reasons().alias("reasons"),
        )
    )


def silver_zones(bronze_zones: DataFrame) -> DataFrame:
    """The lookup typed and renamed for joining; text kept as stored."""
    return bronze_zones.select(
        F.col("locationid").cast("int").alias("location_id"),
        *[F.col(c) for c in ZONE_TEXT_COLUMNS],
    )


def silver_trips_enriched(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every silver trip with borough, zone and service zone of both ends.

    The lookup is broadcast after a size check and joined once per role; a
    trip without a matching zone keeps NULL names.
    """
    return join_roles(
        trips,
        zones,
        roles={"pu_": "pu_location_id", "do_": "do_location_id"},
        dim_key="location_id",
        columns=ZONE_TEXT_COLUMNS,
    )

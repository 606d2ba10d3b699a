"""Shared building blocks of the analytic queries over the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.operators.filters import picked_up_in
from hackney.operators.joins import bounded_broadcast, broadcast_if_small


def nulls_last(name: str, descending: bool = False) -> Column:
    c = F.col(name)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def nulls_first(name: str, descending: bool = False) -> Column:
    c = F.col(name)
    return c.desc_nulls_first() if descending else c.asc_nulls_first()


def year_days(dim_date: DataFrame, year: int) -> DataFrame:
    """The date dimension's days of one calendar year, keyed for the fact.

    At most 366 rows, so it is always broadcast.
    """
    days = dim_date.where(F.col("year") == year).select(
        F.col("date_key").alias("pickup_date_key"), "year", "month"
    )
    return bounded_broadcast(days)


def all_days(dim_date: DataFrame) -> DataFrame:
    """The whole date dimension keyed for the fact; broadcast after a count."""
    days = dim_date.select(F.col("date_key").alias("pickup_date_key"), "year", "month")
    return broadcast_if_small(days)


def fact_in_year(fact: DataFrame, dim_date: DataFrame, year: int) -> DataFrame:
    """Fact rows whose pickup date lies in ``year``, with year and month.

    The join with the date dimension decides membership; the equivalent
    range on pickup_at is added so the filter reaches the fact's scan, where
    it skips the row groups of a stored fact ordered by pickup time.
    """
    return picked_up_in(fact, year).join(
        year_days(dim_date, year), "pickup_date_key"
    )


def fact_with_days(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """All fact rows with the year and month of their pickup date."""
    return fact.join(all_days(dim_date), "pickup_date_key")


def zone_names(dim_zone: DataFrame, key: str, zone_name: str, borough_name: str) -> DataFrame:
    """Zone and borough names keyed by zone_key renamed to ``key``."""
    return broadcast_if_small(
        dim_zone.select(
            F.col("zone_key").alias(key),
            F.col("zone").alias(zone_name),
            F.col("borough").alias(borough_name),
        )
    )


def with_pickup_zone(fact: DataFrame, dim_zone: DataFrame, zone_name: str = "pickup_zone") -> DataFrame:
    """Inner join on the pickup zone: trips with an unknown zone drop out."""
    return fact.join(zone_names(dim_zone, "pu_location_key", zone_name, "borough"), "pu_location_key")


def with_both_boroughs(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Inner joins on both zones, adding pickup_borough and dropoff_borough."""
    pu = broadcast_if_small(
        dim_zone.select(F.col("zone_key").alias("pu_location_key"), F.col("borough").alias("pickup_borough"))
    )
    do = broadcast_if_small(
        dim_zone.select(F.col("zone_key").alias("do_location_key"), F.col("borough").alias("dropoff_borough"))
    )
    return fact.join(pu, "pu_location_key").join(do, "do_location_key")


def with_service_name(fact: DataFrame, dim_service_type: DataFrame) -> DataFrame:
    """Inner join on the service key; the dimension has one row per service."""
    return fact.join(
        bounded_broadcast(dim_service_type.select("service_type_key", "service_type")),
        "service_type_key",
    )

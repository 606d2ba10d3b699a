"""Demand questions: how many trips, when and where.

Every query is a broadcast join of the fact with small dimensions, one
partial aggregation per task, a shuffle of aggregated rows only, and a final
sort or ranking of a few rows.  A hot zone or borough is absorbed by the
partial aggregation; raw trips are never shuffled by a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.expressions import weekday_name, weekday_number
from hackney.functions.measures import exact_sum_2dp, mean_2dp, trip_count
from hackney.operators.ranking import rank_all, top_k, top_n_per_group
from hackney.operators.filters import picked_up_in
from hackney.plans.common import (
    fact_in_year,
    fact_with_days,
    nulls_last,
    with_pickup_zone,
    with_service_name,
    zone_names,
)


def trips_by_month(fact: DataFrame, dim_date: DataFrame, year: int = 2021) -> DataFrame:
    """Trips per month of one pickup year."""
    return (
        fact_in_year(fact, dim_date, year)
        .groupBy("year", "month")
        .agg(trip_count().alias("total_trips"))
        .orderBy("month")
    )


def trips_by_year_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trips per pickup year and month over all years: the load's check."""
    per_day = fact.groupBy("pickup_date_key").agg(trip_count().alias("n"))
    return (
        fact_with_days(per_day, dim_date)
        .groupBy("year", "month")
        .agg(F.sum("n").cast("bigint").alias("total_trips"))
        .orderBy("year", "month")
    )


def trips_by_service_month(
    fact: DataFrame, dim_date: DataFrame, dim_service_type: DataFrame, year: int = 2021
) -> DataFrame:
    """Trips per month and service of one pickup year."""
    return (
        with_service_name(fact_in_year(fact, dim_date, year), dim_service_type)
        .groupBy("year", "month", "service_type")
        .agg(trip_count().alias("total_trips"))
        .orderBy("month", "service_type")
    )


def top_pickup_zones(fact: DataFrame, dim_date: DataFrame, dim_zone: DataFrame, year: int = 2021, k: int = 10) -> DataFrame:
    """The k busiest pickup zones (by zone and borough name) of one year."""
    counts = (
        with_pickup_zone(fact_in_year(fact, dim_date, year), dim_zone)
        .groupBy("pickup_zone", "borough")
        .agg(trip_count().alias("total_trips"))
    )
    return top_k(
        counts,
        [F.col("total_trips").desc(), nulls_last("pickup_zone"), nulls_last("borough")],
        k,
    )


def top_dropoff_zones(fact: DataFrame, dim_date: DataFrame, dim_zone: DataFrame, year: int = 2021, k: int = 10) -> DataFrame:
    """The k busiest dropoff zones among trips picked up in one year."""
    counts = (
        fact_in_year(fact, dim_date, year)
        .join(zone_names(dim_zone, "do_location_key", "dropoff_zone", "borough"), "do_location_key")
        .groupBy("dropoff_zone", "borough")
        .agg(trip_count().alias("total_trips"))
    )
    return top_k(
        counts,
        [F.col("total_trips").desc(), nulls_last("dropoff_zone"), nulls_last("borough")],
        k,
    )


def top_boroughs_by_month(
    fact: DataFrame, dim_date: DataFrame, dim_zone: DataFrame, year: int = 2021, n: int = 5
) -> DataFrame:
    """The n busiest pickup boroughs of each month, numbered 1..n."""
    counts = (
        with_pickup_zone(fact_in_year(fact, dim_date, year), dim_zone)
        .groupBy("year", "month", "borough")
        .agg(trip_count().alias("total_trips"))
    )
    ranked = top_n_per_group(
        counts, ["year", "month"], [F.col("total_trips").desc(), nulls_last("borough")], n
    )
    return ranked.select("year", "month", "borough", "total_trips", "ranking").orderBy("month", "ranking")


def _weekday_hour_counts(fact: DataFrame, year: int, extra: list[str] | None = None) -> DataFrame:
    trips = picked_up_in(fact, year)
    return trips.groupBy(
        *(extra or []),
        weekday_number("pickup_at").alias("day_of_week_num"),
        weekday_name("pickup_at").alias("day_name"),
        F.hour("pickup_at").cast("int").alias("pickup_hour"),
    ).agg(trip_count().alias("total_trips"))


def peak_hours_by_weekday(fact: DataFrame, year: int = 2021, n: int = 5) -> DataFrame:
    """The n busiest pickup hours of each weekday of one year."""
    ranked = top_n_per_group(
        _weekday_hour_counts(fact, year),
        ["day_of_week_num"],
        [F.col("total_trips").desc(), F.col("pickup_hour").asc()],
        n,
    )
    return ranked.orderBy("day_of_week_num", "ranking")


def weekday_ranking(fact: DataFrame, year: int = 2021) -> DataFrame:
    """Weekdays ranked by pickups; ties share a rank and leave a gap."""
    counts = (
        picked_up_in(fact, year)
        .groupBy(
            weekday_number("pickup_at").alias("day_of_week_num"),
            weekday_name("pickup_at").alias("day_name"),
        )
        .agg(trip_count().alias("total_trips"))
    )
    return rank_all(counts, [F.col("total_trips").desc()]).orderBy("ranking", "day_of_week_num")


def hourly_profile_by_service(fact: DataFrame, dim_service_type: DataFrame, year: int = 2021) -> DataFrame:
    """Pickups per service, weekday and hour of one year."""
    named = with_service_name(fact, dim_service_type)
    return _weekday_hour_counts(named, year, ["service_type"]).orderBy(
        "service_type", "day_of_week_num", "pickup_hour"
    )


def zone_daily_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per pickup zone id and day."""
    return (
        trips.groupBy("pu_location_id", F.to_date("pickup_at").alias("pickup_date"))
        .agg(
            trip_count().alias("total_trips"),
            exact_sum_2dp("total_amount").alias("total_revenue"),
            mean_2dp("trip_duration_min").alias("avg_trip_duration_min"),
        )
        .orderBy(nulls_last("pu_location_id"), "pickup_date")
    )

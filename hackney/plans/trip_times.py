"""Duration, distance and speed questions, exact and approximate percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.expressions import round_2dp, time_band
from hackney.functions.measures import exact_mean_2dp, mean_2dp, trip_count
from hackney.operators.aggregates import approx_percentiles, exact_percentiles
from hackney.operators.ranking import top_k
from hackney.operators.filters import picked_up_in
from hackney.plans.common import fact_in_year, nulls_last, with_pickup_zone


def duration_by_month(fact: DataFrame, dim_date: DataFrame, year: int = 2021) -> DataFrame:
    """Mean duration per month; zero durations count, NULLs are skipped."""
    return (
        fact_in_year(fact, dim_date, year)
        .groupBy("year", "month")
        .agg(mean_2dp("trip_duration_min").alias("avg_trip_duration_min"))
        .orderBy("month")
    )


def distance_by_month(fact: DataFrame, dim_date: DataFrame, year: int = 2021) -> DataFrame:
    """Exact mean distance per month."""
    return (
        fact_in_year(fact, dim_date, year)
        .groupBy("year", "month")
        .agg(exact_mean_2dp("trip_distance").alias("avg_trip_distance"))
        .orderBy("month")
    )


def speed_by_borough_band(fact: DataFrame, dim_zone: DataFrame, year: int = 2021) -> DataFrame:
    """Mean miles per hour per pickup borough and time-of-day band."""
    trips = picked_up_in(fact, year).where(F.col("trip_duration_min") > 0)
    mph = F.col("trip_distance").cast("double") / (F.col("trip_duration_min") / F.lit(60.0))
    return (
        with_pickup_zone(trips, dim_zone)
        .groupBy("borough", time_band("pickup_at").alias("time_band"))
        .agg(mean_2dp(mph).alias("avg_mph"))
        .orderBy(nulls_last("borough"), "time_band")
    )


def _timed_trips_in_year(fact: DataFrame, dim_zone: DataFrame, year: int) -> DataFrame:
    trips = picked_up_in(fact, year).where(F.col("trip_duration_min").isNotNull())
    return with_pickup_zone(trips, dim_zone)


def duration_percentiles_by_borough(fact: DataFrame, dim_zone: DataFrame, year: int = 2021) -> DataFrame:
    """Exact median and 90th percentile of duration per pickup borough."""
    out = exact_percentiles(
        _timed_trips_in_year(fact, dim_zone, year),
        ["borough"],
        "trip_duration_min",
        [0.5, 0.9],
        ["p50_duration_min", "p90_duration_min"],
    )
    return out.orderBy(F.col("p90_duration_min").desc_nulls_first(), nulls_last("borough"))


def approx_duration_percentiles_by_borough(
    fact: DataFrame, dim_zone: DataFrame, year: int = 2021, accuracy: int = 10_000
) -> DataFrame:
    """Sketch-based median and 90th percentile per borough, unrounded.

    With accuracy 10,000 the rank error is at most 0.0001 of a group's
    size, well inside one percent.
    """
    out = approx_percentiles(
        _timed_trips_in_year(fact, dim_zone, year),
        ["borough"],
        "trip_duration_min",
        [0.5, 0.9],
        ["p50_duration_min", "p90_duration_min"],
        accuracy,
    )
    return out.orderBy(F.col("p90_duration_min").desc_nulls_first(), nulls_last("borough"))


def top_zones_by_p90_duration(fact: DataFrame, dim_zone: DataFrame, year: int = 2021, k: int = 10) -> DataFrame:
    """The k pickup zones with the longest exact 90th-percentile duration."""
    out = exact_percentiles(
        _timed_trips_in_year(fact, dim_zone, year),
        ["pickup_zone", "borough"],
        "trip_duration_min",
        [0.9],
        ["p90_duration_min"],
    )
    return top_k(
        out,
        [F.col("p90_duration_min").desc_nulls_first(), nulls_last("pickup_zone"), nulls_last("borough")],
        k,
    )


def zone_pair_duration_percentiles(trips: DataFrame, year: int = 2021) -> DataFrame:
    """Exact median and 90th percentile per (pickup id, dropoff id) pair.

    Trips are first counted per pair and duration, so a busy pair is spread
    over all tasks.
    """
    pair = ["pu_location_id", "do_location_id"]
    timed = picked_up_in(trips, year).where(F.col("trip_duration_min").isNotNull())
    p = F.percentile(F.col("trip_duration_min"), [0.5, 0.9], F.col("__n"))
    return (
        timed.groupBy(*pair, "trip_duration_min")
        .agg(trip_count().alias("__n"))
        .groupBy(*pair)
        .agg(F.sum("__n").alias("trips"), p.alias("__p"))
        .select(
            "pu_location_id",
            "do_location_id",
            "trips",
            round_2dp(F.col("__p")[0]).alias("p50_duration_min"),
            round_2dp(F.col("__p")[1]).alias("p90_duration_min"),
        )
        .orderBy(nulls_last("pu_location_id"), nulls_last("do_location_id"))
    )

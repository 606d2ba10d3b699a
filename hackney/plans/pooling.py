"""How many trips could have shared a cab."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ("pu_location_key", "do_location_key")


def ride_pooling_potential(fact: DataFrame, zones: DataFrame, max_wait_s: int = 300) -> DataFrame:
    """The most pairs of trips on each route that start within ``max_wait_s`` seconds.

    Returns (pu_location_id, do_location_id, trips, shared_pairs, saved_pct)
    for every pair of known zones with a trip.  Copies of a trip count once.
    No trip is in two pairs.

    Trips of a route that follow each other within the wait form a run, and
    pairing neighbours leaves at most one trip of a run alone, so a run of n
    trips has n / 2 pairs.  Runs are built per day first: a day holds few runs
    however many trips it has, so a busy route is never ordered whole.
    """
    keys = ("trip_fact_key", *ROUTE, "pickup_at")
    starts = (
        fact.select(*keys)
        .dropna(subset=list(ROUTE))
        .distinct()
        .groupBy(*ROUTE, "pickup_at")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(*ROUTE, F.to_date("pickup_at").alias("day"), F.col("pickup_at").alias("first"), F.col("pickup_at").alias("last"), "trips")
    )
    by_day = _runs(starts, (*ROUTE, "day"), max_wait_s)
    runs = _runs(by_day, ROUTE, max_wait_s)
    routes = runs.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips div 2")).alias("shared_pairs"))
    pickup = zones.select(F.col("zone_key").alias(ROUTE[0]), F.col("location_id").alias("pu_location_id"))
    dropoff = zones.select(F.col("zone_key").alias(ROUTE[1]), F.col("location_id").alias("do_location_id"))
    # Whole hundredths of a percent, rounded half up.
    hundredths = F.expr("(20000 * shared_pairs + trips) div (2 * trips)").cast("decimal(20,0)")
    return (
        routes.join(pickup, ROUTE[0])
        .join(dropoff, ROUTE[1])
        .select(
            "pu_location_id",
            "do_location_id",
            "trips",
            "shared_pairs",
            (hundredths * F.expr("0.01BD")).cast("decimal(38,2)").alias("saved_pct"),
        )
    )


def _runs(spans: DataFrame, within: tuple[str, ...], max_wait_s: int) -> DataFrame:
    """Join spans (first, last, trips) that follow each other within the wait."""
    order = Window.partitionBy(*within).orderBy("first")
    return (
        spans.withColumn("run", F.sum(_apart(F.lag("last").over(order), max_wait_s)).over(order))
        .groupBy(*within, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
        .drop("run")
    )


def _apart(before: Column, max_wait_s: int) -> Column:
    """1 where a span starts later than the wait after the one before, else 0."""
    gap = F.timestamp_diff("MICROSECOND", before, F.col("first"))
    return F.coalesce((gap > max_wait_s * 1_000_000).cast("int"), F.lit(0))

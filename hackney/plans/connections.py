"""The fastest way between zones, over other zones where that is quicker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.operators.aggregates import exact_percentiles
from hackney.session import shared_dir
from hackney.sources.tables import small_scans

#: Durations are added up in halves of a microsecond, in which every median is a whole number.
HALVES = 120_000_000


def direct_connections(trips: DataFrame, dim_zone: DataFrame, min_trips: int = 5) -> DataFrame:
    """(a, b, time, minutes): the exact median duration between two named zones with enough trips."""
    named = dim_zone.where("borough IS NOT NULL AND zone IS NOT NULL").select("location_id")
    moving = trips.where("dropoff_at > pickup_at AND pu_location_id <> do_location_id").select(
        F.col("pu_location_id").alias("a"), F.col("do_location_id").alias("b"), "trip_duration_min"
    )
    busy = moving.groupBy("a", "b").agg(F.count("*").alias("trips")).where(F.col("trips") >= min_trips)
    for end in ("a", "b"):
        busy = busy.join(named.withColumnRenamed("location_id", end), end, "left_semi")
    medians = exact_percentiles(moving, ["a", "b"], "trip_duration_min", [0.5], ["minutes"], rounded=False)
    return medians.join(busy, ["a", "b"], "left_semi").select(
        "a", "b", F.round(F.col("minutes") * HALVES).cast("long").alias("time"), "minutes"
    )


def fastest_zone_connections(trips: DataFrame, dim_zone: DataFrame, min_trips: int = 5) -> DataFrame:
    """The fastest way between every two zones that direct connections join.

    Returns (from_location_id, to_location_id, fastest_min, direct_min, route);
    ``direct_min`` is NULL without a direct connection, ``route`` lists the zones passed.

    All ways found so far are lengthened by one direct connection at a time.  Only
    ways that became faster in the last round are tried again, so rounds get
    smaller and end when none did.  Trips are summed up before that: the rounds handle pairs
    of zones, whose number does not grow with the trips.
    """
    shared_dir(trips.sparkSession)
    # A task holds a count for each duration that it meets between two zones.
    with small_scans(trips.sparkSession):
        direct = direct_connections(trips, dim_zone, min_trips).checkpoint()
    fastest = direct.select("a", "b", "time", F.array("a", "b").alias("route"))
    new = fastest
    onward = direct.select(F.col("a").alias("b"), F.col("b").alias("next"), F.col("time").alias("more"))
    while not new.isEmpty():
        longer = (
            new.join(onward, "b")
            .where("a <> next")
            .groupBy("a", F.col("next").alias("b"))
            .agg(F.min(F.struct((F.col("time") + F.col("more")).alias("time"), F.concat("route", F.array("next")).alias("route"))).alias("way"))
        )
        known = fastest.select("a", "b", F.col("time").alias("known"))
        new = longer.join(known, ["a", "b"], "left").where("known IS NULL OR way.time < known").select("a", "b", "way.*").checkpoint()
        fastest = fastest.join(new, ["a", "b"], "left_anti").union(new).checkpoint()
    return fastest.join(direct.select("a", "b", "minutes"), ["a", "b"], "left").select(
        F.col("a").alias("from_location_id"),
        F.col("b").alias("to_location_id"),
        F.when(F.size("route") == 2, F.col("minutes")).otherwise(F.col("time") / HALVES).alias("fastest_min"),
        F.col("minutes").alias("direct_min"),
        "route",
    )

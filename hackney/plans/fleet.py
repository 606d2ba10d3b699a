"""How many cabs are carrying passengers at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
_START = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hourly_fleet_peak(trips: DataFrame) -> DataFrame:
    """The most trips under way at one instant of each clock hour, and their hours.

    A trip is under way from its pickup up to, not including, its dropoff.
    Returns (service_type, hour_start, peak_trips, trip_hours) for every hour
    with a trip under way.

    Every trip is a step up and a step down.  Steps are summed per second,
    and a running sum inside each hour gives its shape; only then do hours,
    of which there are few, add up to the level at which each one starts.
    """
    second = {name: F.expr(f"timestampdiff(SECOND, {_START}, {name})") for name in ("pickup_at", "dropoff_at")}
    steps = (
        trips.where("dropoff_at > pickup_at")
        .select(
            "service_type",
            F.explode(
                F.array(
                    F.struct(second["pickup_at"].alias("at"), F.lit(1).alias("step")),
                    F.struct(second["dropoff_at"].alias("at"), F.lit(-1).alias("step")),
                )
            ).alias("s"),
        )
        .groupBy("service_type", F.col("s.at").alias("at"))
        .agg(F.sum("s.step").alias("step"))
        .withColumn("hour", F.floor(F.col("at") / HOUR))
    )
    inside = Window.partitionBy("service_type", "hour").orderBy("at")
    left = (F.col("hour") + 1) * HOUR - F.col("at")
    hours = (
        steps.withColumn("level", F.sum("step").over(inside))
        .groupBy("service_type", "hour")
        .agg(
            F.sum("step").alias("net"),
            F.max("level").alias("top"),
            F.min(F.col("at") - F.col("hour") * HOUR).alias("first"),
            F.sum(F.col("step") * left).alias("seconds"),
        )
    )
    by_hour = Window.partitionBy("service_type").orderBy("hour")
    placed = hours.select(
        "*",
        (F.sum("net").over(by_hour) - F.col("net")).alias("open"),
        F.coalesce(F.lead("hour").over(by_hour), F.col("hour") + 1).alias("next"),
    )
    # The level at the start counts unless a step changes it that very second.
    top = F.when(F.col("first") > 0, F.greatest("top", F.lit(0))).otherwise(F.col("top"))
    after = F.col("open") + F.col("net")
    busy = placed.select("service_type", "hour", (F.col("open") + top).alias("peak"), (F.col("open") * HOUR + F.col("seconds")).alias("total"))
    # Hours in which no trip starts or ends, but some go on.
    quiet = placed.where((after > 0) & (F.col("next") > F.col("hour") + 1)).select(
        "service_type", F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), after.alias("peak"), (after * HOUR).alias("total")
    )
    return busy.union(quiet).where("peak > 0").select(
        "service_type",
        F.expr(f"timestampadd(HOUR, CAST(hour AS INT), {_START})").alias("hour_start"),
        F.col("peak").alias("peak_trips"),
        (F.col("total") / float(HOUR)).alias("trip_hours"),
    )

"""Hours in which a zone had far more or fewer pickups than its weekly pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.operators.filters import picked_up_between

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
WEEK_HOURS = 7 * 24
#: How many weeks before and after an hour it is compared with.
WEEKS = 4
#: Makes a median absolute difference comparable with a standard deviation.
MAD_SCALE = 1.4826


def _median(values: Column) -> Column:
    """The median of a short sorted array; the mean of the middle two of an even number."""
    size = F.size(values)
    return (values[F.floor((size - 1) / 2).cast("int")] + values[F.floor(size / 2).cast("int")]) / 2


def unusual_zone_demand(trips: DataFrame, start: dt.datetime, end: dt.datetime, min_score: float = 4.0) -> DataFrame:
    """Hours of [start, end) whose pickups differ from the same hour of nearby weeks.

    Returns (pu_location_id, hour_start, pickups, expected_pickups, score).
    ``expected_pickups`` is the median of the zone's pickups exactly one to four
    weeks before and after.  ``score`` is the difference in units of their spread,
    which is at least one pickup and at least the square root of the expected number.
    ``start`` and ``end`` are full hours, at least two weeks apart.

    Only hours with pickups are stored and sent to the hours they are
    compared with; what is missing there counts as zero.  So an hour without any
    pickup is reported where some were expected, yet no grid of all zones and hours is built.
    """
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    first, last = (int((t - dt.datetime(1970, 1, 1)).total_seconds()) // 3600 for t in (start, end - dt.timedelta(hours=1)))
    hour = F.expr(f"timestampdiff(HOUR, {EPOCH}, pickup_at)")
    counted = (
        picked_up_between(trips.where("pu_location_id IS NOT NULL"), start, end)
        .groupBy("pu_location_id", hour.alias("counted_hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sent = counted.withColumn("weeks", F.explode(F.sequence(F.lit(-WEEKS), F.lit(WEEKS)))).select(
        "pu_location_id", (F.col("counted_hour") + F.col("weeks") * WEEK_HOURS).alias("hour"), "weeks", "n"
    )
    hours = (
        sent.where(F.col("hour").between(first, last))
        .groupBy("pu_location_id", "hour")
        .agg(
            F.coalesce(F.sum(F.when(F.col("weeks") == 0, F.col("n"))), F.lit(0)).alias("pickups"),
            F.collect_list(F.when(F.col("weeks") != 0, F.col("n"))).alias("others"),
        )
    )
    weeks = sum(F.least(F.lit(WEEKS), F.floor(gap / WEEK_HOURS)) for gap in (F.col("hour") - first, last - F.col("hour")))
    empty = F.array_repeat(F.lit(0).cast("bigint"), (weeks - F.size("others")).cast("int"))
    scored = (
        hours.withColumn("others", F.array_sort(F.concat("others", empty)))
        .withColumn("expected_pickups", _median(F.col("others")))
        .withColumn("gaps", F.array_sort(F.transform("others", lambda n: F.abs(n - F.col("expected_pickups")))))
        .withColumn("spread", F.greatest(F.lit(1.0), F.sqrt("expected_pickups"), MAD_SCALE * _median(F.col("gaps"))))
        .withColumn("score", (F.col("pickups") - F.col("expected_pickups")) / F.col("spread"))
    )
    return scored.where(F.abs("score") >= min_score).select(
        "pu_location_id", F.expr(f"timestampadd(HOUR, hour, {EPOCH})").alias("hour_start"), "pickups", "expected_pickups", "score"
    )

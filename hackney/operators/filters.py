"""Row filters and the validity rules of a trip."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.functions.expressions import col


def null_or_non_negative(c: Column | str) -> Column:
    """Written as two conjuncts rather than coalesce so it reaches the scan."""
    c = col(c)
    return c.isNull() | (c >= 0)


def valid_trip(
    pickup: Column | str = "pickup_at",
    dropoff: Column | str = "dropoff_at",
    distance: Column | str = "trip_distance",
    total: Column | str = "total_amount",
) -> Column:
    """Both times present, dropoff not before pickup, distance and total NULL
    or non-negative.  Zero durations and negative fares or tips pass."""
    pickup, dropoff = col(pickup), col(dropoff)
    return (
        pickup.isNotNull()
        & dropoff.isNotNull()
        & (dropoff >= pickup)
        & null_or_non_negative(distance)
        & null_or_non_negative(total)
    )


# Names of the validity rules a trip can break, in sorted order.
REJECTION_RULES = (
    "dropoff_before_pickup",
    "missing_dropoff",
    "missing_pickup",
    "negative_distance",
    "negative_total",
)


def rejection_reasons(
    pickup: Column | str = "pickup_at",
    dropoff: Column | str = "dropoff_at",
    distance: Column | str = "trip_distance",
    total: Column | str = "total_amount",
) -> Column:
    """Sorted array of the rules a trip breaks; empty for a valid trip."""
    pickup, dropoff, distance, total = col(pickup), col(dropoff), col(distance), col(total)
    broken = {
        "dropoff_before_pickup": pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup),
        "missing_dropoff": dropoff.isNull(),
        "missing_pickup": pickup.isNull(),
        "negative_distance": distance.isNotNull() & (distance < 0),
        "negative_total": total.isNotNull() & (total < 0),
    }
    flags = [F.when(broken[name], F.lit(name)) for name in REJECTION_RULES]
    return F.array_compact(F.array(*flags))


def picked_up_between(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips with start <= pickup_at < end.

    On a table that is partitioned by ``pickup_month`` (yyyymm), the months
    follow from the range, so no other month is read.
    """
    bounds = (F.to_timestamp_ntz(F.lit(f"{t:%Y-%m-%d %H:%M:%S.%f}")) for t in (start, end))
    inside = (F.col("pickup_at") >= next(bounds)) & (F.col("pickup_at") < next(bounds))
    if "pickup_month" in trips.columns:
        last = end - dt.timedelta(microseconds=1)
        inside &= F.col("pickup_month").between(start.year * 100 + start.month, last.year * 100 + last.month)
    return trips.where(inside)


def picked_up_in(trips: DataFrame, year: int) -> DataFrame:
    """Trips of one calendar year of pickups."""
    return picked_up_between(trips, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))

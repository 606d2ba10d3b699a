"""How long cabs stand empty between two fares."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60_000_000
_SUMS = "service_type string, location_id int, dropoff_hour int, cabs long, taken long, waited long"


def _instant(column: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {column})")


def cab_waits_between_fares(trips: DataFrame, max_wait_min: float = 30) -> DataFrame:
    """Cabs left in each zone, how many find a fare there and how long those wait.

    A trip leaves its cab where and when it ends.  The next trip of the same
    service that starts in the zone takes the cab that has waited longest, if one was
    left at most ``max_wait_min`` minutes before.  Returns (service_type,
    location_id, dropoff_hour, cabs, taken, avg_wait_min), one row per service,
    zone and hour of day with a cab left.  Trips without duration and NULL zones don't count.

    Trips are counted per service, zone and instant before they meet.  So what
    one task reads in order for a busy zone is bounded by the instants in the
    period, not by its trips, and it holds no more than the cabs waiting.
    """
    longest = int(max_wait_min * MINUTE)
    moving = trips.where("dropoff_at > pickup_at")
    events = [
        moving.select("service_type", F.col(zone).alias("location_id"), _instant(time).alias("at"), F.lit(left).alias("left"))
        for zone, time, left in (("do_location_id", "dropoff_at", 1), ("pu_location_id", "pickup_at", 0))
    ]
    zone = ["service_type", "location_id"]
    instants = (
        events[0].union(events[1]).where("location_id IS NOT NULL").groupBy(*zone, "at")
        .agg(F.sum("left").alias("left"), F.sum(1 - F.col("left")).alias("wanted"))
    )
    sums = (
        instants.repartition(*zone)
        .sortWithinPartitions(*zone, "at")
        .mapInPandas(lambda frames: _wait(frames, longest), _SUMS)
        .groupBy(*zone, "dropoff_hour")
        .agg(*(F.sum(c).alias(c) for c in ("cabs", "taken", "waited")))
    )
    mean = F.when(F.col("taken") > 0, F.col("waited") / F.col("taken") / MINUTE)
    return sums.select(*zone, "dropoff_hour", "cabs", "taken", mean.alias("avg_wait_min"))


def _wait(frames: Iterator[pd.DataFrame], longest: int) -> Iterator[pd.DataFrame]:
    """Match cabs and fares of each zone in the order of time; sums per hour of dropoff."""
    last, waiting = None, deque()
    for frame in frames:
        sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
        for service, location, at, left, wanted in frame.itertuples(index=False, name=None):
            if (service, location) != last:
                last, waiting = (service, location), deque()
            if left:
                waiting.append([at, left])
                sums[service, location, at // (60 * MINUTE) % 24][0] += left
            while waiting and waiting[0][0] < at - longest:
                waiting.popleft()
            while wanted and waiting:
                since, cabs = waiting[0]
                taken = min(cabs, wanted)
                hour = sums[service, location, since // (60 * MINUTE) % 24]
                hour[1] += taken
                hour[2] += taken * (at - since)
                wanted -= taken
                waiting[0][1] -= taken
                if taken == cabs:
                    waiting.popleft()
        rows = [(*key, *values) for key, values in sums.items()]
        yield pd.DataFrame(rows, columns=["service_type", "location_id", "dropoff_hour", "cabs", "taken", "waited"])

"""What a corrected delivery changes against the first one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What names a trip in both deliveries.
TRIP = ("source_month", "vendorid", "pickup_at", "dropoff_at", "pulocationid", "dolocationid", "trip_distance")


def reissue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips that two deliveries of the same months hold differently.

    Both are in the raw trip layout; of ``old``, only the months that ``new``
    delivers count.  Returns the columns of TRIP, ``change`` ('withdrawn',
    'added' or 'changed'), and the rows and exact total amounts of both.  All
    columns but the load instant are compared, NULL equal to NULL, and repeats
    count.  Two equal deliveries give no rows.

    Equal rows are counted first, so a trip delivered very often is one row
    before trips are put together.
    """
    months = new.select("source_month").distinct()
    sides = old.join(months, "source_month", "left_semi").select(*new.columns, F.lit(1).alias("old"), F.lit(0).alias("new"))
    sides = sides.unionByName(new.select("*", F.lit(0).alias("old"), F.lit(1).alias("new")))
    columns = [c for c in new.columns if c != "ingest_ts"]
    counted = sides.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new")).withColumns(
        {
            "pickup_at": F.coalesce("pickup_datetime", "tpep_pickup_datetime", "lpep_pickup_datetime"),
            "dropoff_at": F.coalesce("dropoff_datetime", "tpep_dropoff_datetime", "lpep_dropoff_datetime"),
        }
    )
    amount = F.coalesce("total_amount", F.lit(0).cast("decimal(18,4)"))
    trips = counted.groupBy(*TRIP).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        *(F.sum(amount * F.col(side)).cast("decimal(38,4)").alias(f"{side}_total") for side in ("old", "new")),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"),
    )
    change = F.when(F.col("new_rows") == 0, "withdrawn").when(F.col("old_rows") == 0, "added").otherwise("changed")
    return trips.where("differs").select(*TRIP, change.alias("change"), "old_rows", "new_rows", "old_total", "new_total")

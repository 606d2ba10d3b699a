"""How each load changes monthly figures that were reported before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.operators.filters import valid_trip
from hackney.plans.silver import unified_times

FIGURES = ("trips", "revenue")


def monthly_revenue_restatements(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """One row per load and pickup month whose trips or revenue the load changed.

    ``deliveries`` holds the raw trips of all loads, each with the load that
    brought it and the one that replaced it; ``log`` names the loads.  Returns (load_no, service_type,
    source_month, pickup_month, trips_before, trips_after, revenue_before, revenue_after).

    A load adds the figures of its own delivery and takes away those of the one it
    replaced.  So every trip is read once and summed up at once; the figures before and after
    follow from running sums over a few rows per month.
    """
    month = F.format_string("%04d-%02d", F.year("pickup_at"), F.month("pickup_at"))
    delivered = (
        unified_times(deliveries).where(valid_trip())
        .groupBy("load_no", "replaced_by", month.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,4)").alias("revenue"))
    )
    signed = F.explode(F.array(F.struct(F.col("load_no").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced_by").alias("at"), F.lit(-1).alias("sign"))))
    changes = (
        delivered.select("*", signed.alias("change")).where("change.at IS NOT NULL")
        .groupBy(F.col("change.at").alias("load_no"), "pickup_month")
        .agg(*(F.sum(F.when(F.col("change.sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in FIGURES))
        .where("trips <> 0 OR revenue <> 0")
    )
    so_far = Window.partitionBy("pickup_month").orderBy("load_no").rowsBetween(Window.unboundedPreceding, 0)
    types = {"trips": "bigint", "revenue": "decimal(38,4)"}
    after = {f"{c}_after": F.sum(c).over(so_far).cast(types[c]) for c in FIGURES}
    before = {f"{c}_before": (F.col(f"{c}_after") - F.col(c)).cast(types[c]) for c in FIGURES}
    names = log.select("load_no", "service_type", "source_month")
    return changes.withColumns(after).withColumns(before).join(names, "load_no").select(
        *names.columns, "pickup_month", *(f"{c}_{when}" for c in FIGURES for when in ("before", "after"))
    )

"""Load and model audits: coverage, rejects, unknown zones, key repeats and
the gold assertions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hackney.functions.expressions import round_decimal_2dp
from hackney.functions.measures import trip_count
from hackney.operators.filters import valid_trip
from hackney.operators.joins import bounded_broadcast, broadcast_if_small
from hackney.plans.common import nulls_last
from hackney.plans.gold import Gold
from hackney.plans.silver import unified_times
from hackney.schemas import BRONZE_TRIPS, LINEAGE_COLUMNS


def load_coverage(bronze: DataFrame) -> DataFrame:
    """Rows and last load instant per (source_month, service_type) slice."""
    return (
        bronze.groupBy("source_month", "service_type")
        .agg(trip_count().alias("row_count"), F.max("ingest_ts").alias("last_ingest_ts"))
        .orderBy("source_month", "service_type")
    )


def off_month_trips(trips: DataFrame) -> DataFrame:
    """Valid trips whose pickup month differs from the feed month."""
    pickup_month = F.date_format("pickup_at", "yyyy-MM")
    return (
        trips.withColumn("pickup_month", pickup_month)
        .where(F.col("pickup_month") != F.col("source_month"))
        .groupBy("service_type", "source_month", "pickup_month")
        .agg(
            trip_count().alias("trips"),
            F.min("pickup_at").alias("earliest_pickup"),
            F.max("pickup_at").alias("latest_pickup"),
        )
        .orderBy("service_type", "source_month", "pickup_month")
    )


def unknown_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per role and zone id, valid trips whose id has no lookup row.

    One pass counts trips per pair of ids; both roles are derived from the
    pairs, and only distinct ids meet the lookup in the anti-join.
    """
    known = broadcast_if_small(zones.select(F.col("location_id").alias("__known")).distinct())
    pairs = trips.groupBy("pu_location_id", "do_location_id").agg(trip_count().alias("__n"))
    roles = F.create_map(F.lit("pickup"), F.col("pu_location_id"), F.lit("dropoff"), F.col("do_location_id"))
    per_id = (
        pairs.select("__n", F.explode(roles).alias("role", "location_id"))
        .groupBy("role", "location_id")
        .agg(F.sum("__n").alias("trips"))
    )
    orphans = per_id.join(known, per_id["location_id"] == known["__known"], "left_anti")
    return orphans.orderBy("role", nulls_last("location_id"))


def fact_duplicate_keys(fact: DataFrame) -> DataFrame:
    """Trip keys held by two or more fact rows, with how many."""
    return (
        fact.groupBy("trip_fact_key")
        .agg(trip_count().alias("rows"))
        .where(F.col("rows") > 1)
        .orderBy(F.col("rows").desc(), "trip_fact_key")
    )


def trip_count_reconciliation(bronze: DataFrame, fact: DataFrame, dim_service_type: DataFrame) -> DataFrame:
    """Raw, rejected, silver and fact rows per feed slice.

    One pass over the raw table counts raw, valid and rejected rows; one
    pass over the fact counts fact rows and unknown pickup zones.
    """
    raw = (
        unified_times(bronze)
        .groupBy("service_type", "source_month")
        .agg(
            trip_count().alias("raw_rows"),
            F.count_if(~valid_trip()).cast("bigint").alias("rejected_rows"),
            F.count_if(valid_trip()).cast("bigint").alias("silver_rows"),
        )
    )
    services = bounded_broadcast(dim_service_type.select("service_type_key", F.col("service_type").alias("__service")))
    facts = (
        fact.join(services, "service_type_key", "left")
        .groupBy(F.col("__service").alias("service_type"), "source_month")
        .agg(
            trip_count().alias("fact_rows"),
            F.count_if(F.col("pu_location_key").isNull()).cast("bigint").alias("unknown_pickup_zone_rows"),
        )
    )
    return (
        raw.join(facts, ["service_type", "source_month"], "left")
        .select(
            "service_type",
            "source_month",
            "raw_rows",
            "rejected_rows",
            "silver_rows",
            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce("unknown_pickup_zone_rows", F.lit(0)).cast("bigint").alias("unknown_pickup_zone_rows"),
        )
        .orderBy("service_type", "source_month")
    )


# The gold assertions: (table, column, check, parent table, parent column).
GOLD_ASSERTIONS = (
    ("dim_service_type", "service_type_key", "not_null", None, None),
    ("dim_service_type", "service_type_key", "unique", None, None),
    ("dim_service_type", "service_type", "not_null", None, None),
    ("dim_service_type", "service_type", "unique", None, None),
    ("dim_zone", "zone_key", "not_null", None, None),
    ("dim_zone", "zone_key", "unique", None, None),
    ("dim_date", "date_key", "not_null", None, None),
    ("dim_date", "date_key", "unique", None, None),
    ("fact_trips", "trip_fact_key", "not_null", None, None),
    ("fact_trips", "trip_fact_key", "unique", None, None),
    ("fact_trips", "service_type_key", "not_null", None, None),
    ("fact_trips", "service_type_key", "relationships", "dim_service_type", "service_type_key"),
    ("fact_trips", "pickup_date_key", "not_null", None, None),
    ("fact_trips", "pickup_date_key", "relationships", "dim_date", "date_key"),
    ("fact_trips", "pu_location_key", "relationships", "dim_zone", "zone_key"),
    ("fact_trips", "do_location_key", "relationships", "dim_zone", "zone_key"),
)


def _metric(name: str) -> str:
    return name.replace(".", "__")


def fact_counts(fact: DataFrame) -> DataFrame:
    """What the assertions on the fact need of each feed month, in few rows.

    For each dimension key, ``rows`` counts the fact rows per value.  For the trip
    key it counts those without one, and ``repeated`` the keys of several rows.  That
    key is made from the feed month among others, so no two months share one, and
    a month's counts hold until its trips change.
    """
    keys = [column for table, column, check, *_ in GOLD_ASSERTIONS if (table, check) == ("fact_trips", "relationships")]
    texts = fact.select(F.col("source_month").alias("feed_month"), *[F.col(c).cast("string").alias(c) for c in keys])
    held = (
        texts.unpivot("feed_month", keys, "column_name", "value")
        .groupBy("feed_month", "column_name", "value")
        .agg(trip_count().alias("rows"))
    )
    missing = F.col("trip_fact_key").isNull()
    trip_keys = (
        fact.groupBy(F.col("source_month").alias("feed_month"), "trip_fact_key")
        .agg(trip_count().alias("rows"))
        .groupBy("feed_month")
        .agg(
            F.sum(F.when(missing, F.col("rows")).otherwise(0)).alias("rows"),
            F.count_if(~missing & (F.col("rows") > 1)).cast("bigint").alias("repeated"),
        )
    )
    return held.withColumn("repeated", F.lit(0).cast("bigint")).unionByName(
        trip_keys.withColumns({"column_name": F.lit("trip_fact_key"), "value": F.lit(None).cast("string")})
    )


def _fact_failures(counts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the failures of every assertion on the fact."""
    checks = [a for a in GOLD_ASSERTIONS if a[0] == "fact_trips"]
    parents = [
        tables[parent].select(F.lit(column).alias("column_name"), F.col(parent_column).cast("string").alias("value"))
        for _, column, _, parent, parent_column in checks
        if parent
    ]
    known = reduce(DataFrame.union, parents).where("value IS NOT NULL").distinct().withColumn("known", F.lit(True))
    missing = F.col("value").isNull()
    failing = {
        "not_null": F.when(missing, F.col("rows")),
        "unique": F.col("repeated"),
        "relationships": F.when(~missing & F.col("known").isNull(), F.col("rows")),
    }
    return counts.join(broadcast_if_small(known), ["column_name", "value"], "left").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("column_name") == column, failing[check])), F.lit(0)).cast("bigint").alias(_metric(f"{column}.{check}"))
            for _, column, check, *_ in checks
        ]
    )


def gold_quality_report(gold: Gold, counts: DataFrame | None = None) -> DataFrame:
    """One row per gold assertion with its number of failures.

    Per dimension, every NULL count comes from a single aggregation pass, and a
    unique check is one grouped count of the column.  The fact is judged by its
    ``fact_counts``, or by ``counts`` where these are stored.  The per-table rows are
    then unpivoted into one row per assertion.
    """
    tables = gold.tables()
    parts = []
    for table in dict.fromkeys(t for t, *_ in GOLD_ASSERTIONS):
        if table == "fact_trips":
            row_checks = [_fact_failures(fact_counts(gold.fact_trips) if counts is None else counts, tables)]
        else:
            df, checks = tables[table], [(column, check) for t, column, check, *_ in GOLD_ASSERTIONS if t == table]
            nulls = [
                F.count_if(F.col(c).isNull()).cast("bigint").alias(_metric(f"{c}.{check}")) for c, check in checks if check == "not_null"
            ]
            row_checks = [df.agg(*nulls)]
            for column in (c for c, check in checks if check == "unique"):
                repeats = (
                    df.where(F.col(column).isNotNull())
                    .groupBy(column)
                    .agg(F.count(F.lit(1)).alias("__n"))
                    .agg(F.count_if(F.col("__n") > 1).cast("bigint").alias(_metric(f"{column}.unique")))
                )
                row_checks.append(repeats)
        for part in row_checks:
            long = part.unpivot([], part.columns, "metric", "failures").select(
                F.lit(table).alias("table_name"),
                F.split("metric", "__").getItem(0).alias("column_name"),
                F.split("metric", "__").getItem(1).alias("check_name"),
                F.col("failures").cast("bigint").alias("failures"),
            )
            parts.append(long)
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0).orderBy("table_name", "column_name", "check_name")


# Raw fields profiled per feed slice: all that a feed delivers.
PROFILED_FIELDS = tuple(c for c in BRONZE_TRIPS.names if c not in LINEAGE_COLUMNS)


def feed_quality_profile(bronze: DataFrame) -> DataFrame:
    """Per feed slice and raw field: rows, NULL, zero and negative counts.

    One aggregation pass over the raw table; the per-slice row of counters
    is then unpivoted to one row per field.  Compared month over month it
    shows a broken delivery (a field that turned NULL, a sign flip) before
    it reaches gold.  Times and texts are never zero or negative.
    """
    aggs = [trip_count().alias("rows")]
    for c in PROFILED_FIELDS:
        is_number = isinstance(BRONZE_TRIPS[c].dataType, NumericType)
        v = F.col(c) if is_number else F.lit(None).cast("int")
        aggs += [
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__null"),
            F.count_if(v == 0).cast("bigint").alias(f"{c}__zero"),
            F.count_if(v < 0).cast("bigint").alias(f"{c}__negative"),
        ]
    per_slice = bronze.groupBy("service_type", "source_month").agg(*aggs)
    stacked = per_slice.select(
        "service_type",
        "source_month",
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.col(f"{c}__null").alias("null_rows"),
                        F.col(f"{c}__zero").alias("zero_rows"),
                        F.col(f"{c}__negative").alias("negative_rows"),
                    )
                    for c in PROFILED_FIELDS
                ]
            )
        ).alias("p"),
    )
    return stacked.select(
        "service_type",
        "source_month",
        "p.field",
        "rows",
        "p.null_rows",
        "p.zero_rows",
        "p.negative_rows",
        round_decimal_2dp(F.try_divide(F.col("p.null_rows").cast("decimal(38,18)") * 100, F.col("rows"))).alias("null_pct"),
    ).orderBy("service_type", "source_month", "field")


def feed_quality_drift(bronze: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Month-over-month change of each field's NULL and negative shares.

    Built on the per-slice profile, which has one row per slice and field,
    so the window over months (partitioned by service and field) sorts a
    few rows per partition.  ``flagged`` marks a jump of more than
    ``threshold_pct`` percentage points in either share.
    """
    profile = feed_quality_profile(bronze).withColumn(
        "negative_pct",
        round_decimal_2dp(F.try_divide(F.col("negative_rows").cast("decimal(38,18)") * 100, F.col("rows"))),
    )
    w = Window.partitionBy("service_type", "field").orderBy("source_month")
    # A month whose predecessor was not delivered has nothing to compare with.
    before = F.date_format(F.add_months(F.to_date(F.concat("source_month", F.lit("-01"))), -1), "yyyy-MM")
    follows = F.lag("source_month").over(w) == before
    drift = profile.select(
        "service_type",
        "source_month",
        "field",
        "null_pct",
        F.when(follows, F.lag("null_pct").over(w)).alias("previous_null_pct"),
        "negative_pct",
        F.when(follows, F.lag("negative_pct").over(w)).alias("previous_negative_pct"),
    )
    jump = F.greatest(
        F.abs(F.col("null_pct") - F.col("previous_null_pct")),
        F.abs(F.col("negative_pct") - F.col("previous_negative_pct")),
    )
    return drift.withColumn("flagged", F.coalesce(jump > F.lit(threshold_pct), F.lit(False))).orderBy(
        "service_type", "field", "source_month"
    )


FARE_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)


def fare_arithmetic(trips: DataFrame) -> DataFrame:
    """How far totals are from the sum of their parts, and how often.

    One row per slice and gap (total minus parts, a NULL part being 0), with
    the trips and what they were billed.  Trips without a total have the gap NULL.
    """
    parts = sum((F.coalesce(F.col(c), F.lit(0)) for c in FARE_PARTS[1:]), F.coalesce(F.col(FARE_PARTS[0]), F.lit(0)))
    gap = (F.col("total_amount") - parts).cast("decimal(38,4)")
    return (
        trips.groupBy("service_type", "source_month", gap.alias("gap"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(38,4)").alias("billed"))
    )

"""End-to-end mart jobs: publish silver views, build and refresh gold.

Stored layout under a warehouse folder::

    raw/trips       raw trip table, partitioned by (source_month, service_type)
    raw/zones       raw zone lookup
    raw/replaced    raw trips that a later monthly load replaced
    gold/members    dimension members per feed slice (small)
    gold/dim_*      the five dimensions
    gold/fact_trips the fact, partitioned by (source_month, service_type_key)
    quality/counts  what the gold assertions need of the fact, per feed month (small)

Dimensions are written before the fact that refers to them.  A small state
table says whether the gold tables are whole; it is set back before the first
change and set again after the last one.  A refresh that finds them not whole
rebuilds all of them, so a run stopped anywhere and started again ends in the
state of an uninterrupted run.  After a slice reload only that slice's
members and fact partition are recomputed; the dimensions are re-derived from
the small members table, which equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.jobs.ingest import load_trip_slices, load_zone_lookup, prepare_trip_batch, read_raw_trips, store_trip_batch
from hackney.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from hackney.plans import audit, demand, silver
from hackney.plans.gold import Gold, dim_zone, dims_from_members, fact_trips, trip_members
from hackney.schemas import BRONZE_TRIPS, BRONZE_ZONES, GOLD_SCHEMAS, SLICE_COLUMNS, TRIP_MEMBERS
from hackney.session import fresh_dir, shared_dir
from hackney.sources.feeds import FEED_TABLES, ZONE_TABLE, table_path, utc_now
from hackney.sources.tables import read_table, replace_partitions, replace_table, table_exists

FACT_PARTITIONS = ("source_month", "service_type_key")
VIEW_SQL = Path(__file__).with_name("silver_views.sql")


@dataclass(frozen=True)
class Warehouse:
    """Paths of the stored tables below one root folder."""

    root: str

    @property
    def raw_trips(self) -> str:
        return f"{self.root}/raw/trips"

    @property
    def raw_zones(self) -> str:
        return f"{self.root}/raw/zones"

    @property
    def replaced_trips(self) -> str:
        return f"{self.root}/raw/replaced"

    @property
    def members(self) -> str:
        return f"{self.root}/gold/members"

    @property
    def load_log(self) -> str:
        return f"{self.root}/quality/load_log"

    @property
    def open_loads(self) -> str:
        return f"{self.root}/quality/open_loads"

    @property
    def fact_counts(self) -> str:
        return f"{self.root}/quality/counts"

    @property
    def behind(self) -> str:
        return f"{self.root}/gold/behind"

    @property
    def gold_state(self) -> str:
        return f"{self.root}/gold/state"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quality/rejected_trips"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"


def read_gold(spark: SparkSession, wh: Warehouse) -> Gold:
    return Gold(**{name: read_table(spark, wh.gold(name), schema) for name, schema in GOLD_SCHEMAS.items()})


def read_raw_zones(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table(spark, wh.raw_zones, BRONZE_ZONES)


def publish_silver_views(spark: SparkSession, wh: Warehouse, prefix: str = "", lasting: bool = False) -> dict[str, DataFrame]:
    """Publish silver_trips, silver_zones and silver_trips_enriched as views.

    They are SQL views over the stored raw tables, so they hold no rows and
    see the raw tables as they are when read.  The lookup gets a broadcast
    hint only after its size is checked.  ``lasting`` views outlive the session.
    """
    zone_rows = read_raw_zones(spark, wh).limit(MAX_BROADCAST_ROWS + 1).count()
    hint = "/*+ BROADCAST(zp, zd) */" if zone_rows <= MAX_BROADCAST_ROWS else ""
    text = VIEW_SQL.read_text().format(
        kind="VIEW" if lasting else "TEMPORARY VIEW",
        prefix=prefix,
        raw_trips=f"parquet.`{wh.raw_trips}`",
        raw_zones=f"parquet.`{wh.raw_zones}`",
        zone_hint=hint,
    )
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    for statement in body.split(";"):
        if statement.strip():
            spark.sql(statement)
    names = ("silver_trips", "silver_zones", "silver_trips_enriched")
    return {n: spark.table(f"{prefix}{n}") for n in names}


def _set_whole(spark: SparkSession, wh: Warehouse, whole: bool) -> None:
    replace_table(spark.createDataFrame([(whole,)], "whole boolean").coalesce(1), wh.gold_state)


def _is_whole(spark: SparkSession, wh: Warehouse) -> bool:
    """Whether the last change of the gold tables was completed."""
    if not table_exists(spark, wh.gold_state):
        return False
    rows = spark.read.schema("whole boolean").parquet(wh.gold_state).collect()
    return bool(rows) and all(r["whole"] for r in rows)


def _write_dimensions(spark: SparkSession, wh: Warehouse, zones: DataFrame) -> dict[str, DataFrame]:
    members = read_table(spark, wh.members, TRIP_MEMBERS)
    dims = dims_from_members(members)
    dims["dim_zone"] = dim_zone(zones)
    stored = {}
    for name, df in dims.items():
        replace_table(df.coalesce(1), wh.gold(name))
        stored[name] = read_table(spark, wh.gold(name), GOLD_SCHEMAS[name])
    return stored


FACT_COUNTS = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("repeated", T.LongType()),
        T.StructField("feed_month", T.StringType()),
    ]
)


def _count_fact(spark: SparkSession, wh: Warehouse, months: set[str] | None = None) -> None:
    """Store the counts by which the fact is judged: of some feed months, or of all.

    If none are stored, all months are counted.
    """
    fact = read_gold(spark, wh).fact_trips
    if months and table_exists(spark, wh.fact_counts) and not read_table(spark, wh.fact_counts, FACT_COUNTS).isEmpty():
        changed = fact.where(F.col("source_month").isin(*months))
        replace_partitions(audit.fact_counts(changed), wh.fact_counts, ["feed_month"])
    else:
        replace_table(audit.fact_counts(fact), wh.fact_counts, ["feed_month"])


def build_gold_mart(
    spark: SparkSession, trips: DataFrame, zones: DataFrame, wh: Warehouse, assert_after: bool = True
) -> tuple[Gold, DataFrame | None]:
    """Rebuild the five dimensions and the fact from silver, then assert.

    One pass over silver writes the per-slice members; the dimensions are
    derived from them and written; the fact is then written from silver and
    the stored dimensions.  Returns the stored gold tables and the
    assertion report, which never stops the job or removes rows.
    """
    _set_whole(spark, wh, False)
    replace_table(trip_members(trips), wh.members, SLICE_COLUMNS)
    dims = _write_dimensions(spark, wh, zones)
    fact = fact_trips(trips, dims["dim_service_type"], dims["dim_zone"])
    replace_table(fact, wh.gold("fact_trips"), FACT_PARTITIONS)
    if assert_after:
        _count_fact(spark, wh)
    elif table_exists(spark, wh.fact_counts):
        replace_table(spark.createDataFrame([], FACT_COUNTS), wh.fact_counts)
    _set_whole(spark, wh, True)
    gold = read_gold(spark, wh)
    return gold, (assert_gold(spark, gold, wh, read_table(spark, wh.fact_counts, FACT_COUNTS)) if assert_after else None)


def assert_gold(spark: SparkSession, gold: Gold, wh: Warehouse, counts: DataFrame | None = None) -> DataFrame:
    """Evaluate the gold assertions, store the report and return it.

    ``counts`` are the stored ``fact_counts`` of this fact, if there are any.
    """
    report = audit.gold_quality_report(gold, counts)
    path = f"{wh.root}/quality/gold_assertions"
    replace_table(report.coalesce(1), path)
    return spark.read.parquet(path).orderBy("table_name", "column_name", "check_name")


#: Digests of repeated keys up to this number, 8 bytes each, are sent to every task.
MAX_REPEATED = 2_000_000


def deduplicate_fact(spark: SparkSession, gold: Gold, wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep one fact row per trip key and set the surplus copies aside.

    Copies of a trip differ in a few charges at most; the first in the order of
    all columns stays, whole.  Returns the stored unique fact, the stored
    surplus rows and the gold assertions on the result.

    Most keys stand alone.  Digests of the keys show which may not, and only the rows of
    those are compared; the others are written as they are.  Equal rows are
    counted before keys meet, so a trip delivered very often is one row.
    """
    shared_dir(spark)
    columns = gold.fact_trips.columns
    fact = gold.fact_trips.withColumn("_digest", F.xxhash64("trip_fact_key"))
    repeated = fact.groupBy("_digest").count().where("count > 1").select("_digest").checkpoint()
    alone, several = fact.limit(0), fact
    if repeated.count() <= MAX_REPEATED:
        alone = fact.join(F.broadcast(repeated), "_digest", "left_anti")
        several = fact.join(F.broadcast(repeated), "_digest", "left_semi")
    counted = several.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    place = F.row_number().over(Window.partitionBy("trip_fact_key").orderBy(*columns))
    path = fresh_dir(spark, "repeated-trips")
    replace_table(counted.withColumn("place", place), path)
    ordered = spark.read.parquet(path)
    replace_table(alone.select(columns).union(ordered.where("place = 1").select(columns)), wh.gold("unique_fact_trips"))
    others = ordered.withColumn("surplus", F.col("copies") - (F.col("place") == 1).cast("int")).where("surplus > 0")
    others = others.select(*columns, F.explode(F.sequence(F.lit(1), "surplus")).alias("copy")).drop("copy")
    replace_table(others, wh.gold("surplus_fact_trips"))
    schema = GOLD_SCHEMAS["fact_trips"]
    unique = read_table(spark, wh.gold("unique_fact_trips"), schema)
    report = assert_gold(spark, replace(gold, fact_trips=unique), wh)
    return unique, read_table(spark, wh.gold("surplus_fact_trips"), schema), report


def refresh_gold_after_reload(
    spark: SparkSession, wh: Warehouse, slices: list[tuple[str, str]]
) -> tuple[Gold, DataFrame]:
    """Bring gold up to date after raw slices (source_month, service) reloaded.

    The slices' members are recomputed from the raw partitions alone and
    the dimensions re-derived.  If every service keeps its key, only the
    slices' fact partitions are rewritten, and only their months are counted anew
    for the assertions on the whole fact; if a key moved (a new service
    sorted before an old one), the zone lookup changed since, or a slice lost
    all its trips, the whole fact is rewritten so it stays consistent.  So it
    is after a run that was stopped part-way, and when no slice is given.
    """
    raw = read_raw_trips(spark, wh.raw_trips)
    zones = silver.silver_zones(read_raw_zones(spark, wh))
    if not slices:
        return build_gold_mart(spark, silver.silver_trips(raw), zones, wh)
    pairs = [(F.col("source_month") == month) & (F.col("service_type") == service) for month, service in slices]
    wanted = reduce(Column.__or__, pairs)
    slice_trips = silver.silver_trips(raw.where(wanted))
    slice_members = trip_members(slice_trips)
    present = {(r[0], r[1]) for r in slice_members.select(*SLICE_COLUMNS).distinct().collect()}
    if present != set(slices) or not _is_whole(spark, wh) or _zones_changed(spark, wh, zones):
        # A slice without valid trips leaves nothing to overwrite its old
        # partitions with, and the stored tables say nothing certain after a
        # stopped run, so everything is rebuilt from silver.
        return build_gold_mart(spark, silver.silver_trips(raw), zones, wh)
    old_keys = {r["service_type"]: r["service_type_key"] for r in read_gold(spark, wh).dim_service_type.collect()}
    _set_whole(spark, wh, False)
    replace_partitions(slice_members, wh.members, SLICE_COLUMNS)
    dims = _write_dimensions(spark, wh, zones)
    new_keys = {r["service_type"]: r["service_type_key"] for r in dims["dim_service_type"].collect()}
    if all(new_keys.get(name) == key for name, key in old_keys.items()):
        fact = fact_trips(slice_trips, dims["dim_service_type"], dims["dim_zone"])
        replace_partitions(fact, wh.gold("fact_trips"), FACT_PARTITIONS)
        _count_fact(spark, wh, {month for month, _ in slices})
    else:
        fact = fact_trips(silver.silver_trips(raw), dims["dim_service_type"], dims["dim_zone"])
        replace_table(fact, wh.gold("fact_trips"), FACT_PARTITIONS)
        _count_fact(spark, wh)
    _set_whole(spark, wh, True)
    gold = read_gold(spark, wh)
    return gold, assert_gold(spark, gold, wh, read_table(spark, wh.fact_counts, FACT_COUNTS))


BEHIND = "source_month string, service_type string"


def mark_behind(spark: SparkSession, wh: Warehouse, slices: list[tuple[str, str]]) -> None:
    """Note raw slices (source_month, service) that are about to change.

    Gold is behind on them until ``catch_up_gold`` has taken them in.
    """
    spark.createDataFrame(slices, BEHIND).coalesce(1).write.mode("append").parquet(wh.behind)


def catch_up_gold(spark: SparkSession, wh: Warehouse) -> Gold:
    """Take every slice into gold that changed in the raw table since gold last did.

    As the list of slices is written before the raw table changes and emptied
    after gold has them, a run stopped anywhere is made good by the next one.
    One job at a time may change a warehouse.
    """
    listed = spark.read.schema(BEHIND).parquet(wh.behind).distinct().collect() if table_exists(spark, wh.behind) else []
    if not listed and _is_whole(spark, wh):
        return read_gold(spark, wh)
    gold, _ = refresh_gold_after_reload(spark, wh, [tuple(r) for r in listed])
    replace_table(spark.createDataFrame([], BEHIND).coalesce(1), wh.behind)
    return gold


def replace_slices(spark: SparkSession, feeds: dict[str, DataFrame], wh: Warehouse, load_ts: dt.datetime | None = None) -> Gold:
    """Load feed batches over their slices of the raw table and take them into gold."""
    batch = prepare_trip_batch(feeds, load_ts or utc_now())
    mark_behind(spark, wh, [tuple(r) for r in batch.select(*SLICE_COLUMNS).distinct().collect()])
    store_trip_batch(spark, batch, wh.raw_trips)
    return catch_up_gold(spark, wh)


def _zones_changed(spark: SparkSession, wh: Warehouse, zones: DataFrame) -> bool:
    """Whether the stored zone dimension differs from the lookup as it is now."""
    new, old = dim_zone(zones), read_table(spark, wh.gold("dim_zone"), GOLD_SCHEMAS["dim_zone"])
    old = old.select(new.columns)
    return not (new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty())


LOAD_LOG = (
    "load_no bigint, service_type string, source_month string, raw_rows bigint, "
    "replaced_rows bigint, slice_fact_rows bigint, fact_rows bigint"
)
#: A load whose slice gold may not have taken in yet.
OPEN_LOADS = (
    "load_no bigint, service_type string, source_month string, raw_rows bigint, replaced_rows bigint, load_ts timestamp"
)


def read_load_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per finished load; none before the first."""
    if not table_exists(spark, wh.load_log):
        return spark.createDataFrame([], LOAD_LOG)
    return spark.read.schema(LOAD_LOG).parquet(wh.load_log).orderBy("load_no")


def load_month(
    spark: SparkSession,
    feed: DataFrame,
    wh: Warehouse,
    service_type: str = "yellow",
    year: int = 2021,
    month: int = 1,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Load one monthly feed, bring gold up to date and log the change.

    ``feed`` holds the month's rows.  An unknown service or an empty feed
    raises before anything is written.  Only the feed's own slice of the raw
    table is replaced, and the rows it held are kept (``read_deliveries``).
    Returns the whole load log, one row per load.

    A load is noted as open before it changes the raw table and closed after
    gold and the log have it.  So a load that was stopped anywhere is made good
    by the next one, whichever month that brings.
    """
    finish_loads(spark, wh)
    service, source_month = service_type.strip().lower(), f"{int(year)}-{int(month):02d}"
    load_ts = load_ts or utc_now()
    batch = prepare_trip_batch({service: feed.withColumn("feed_month", F.lit(source_month))}, load_ts)
    old = _slice(read_raw_trips(spark, wh.raw_trips), source_month, service) if table_exists(spark, wh.raw_trips) else None
    replaced = old.count() if old else 0
    number = 1 + (read_load_log(spark, wh).agg(F.max("load_no")).first()[0] or 0)
    if replaced:
        replace_partitions(old.withColumn("replaced_by", F.lit(number)), wh.replaced_trips, ["replaced_by"])
    opened = [(number, service, source_month, batch.count(), replaced, load_ts)]
    replace_table(spark.createDataFrame(opened, OPEN_LOADS).coalesce(1), wh.open_loads)
    mark_behind(spark, wh, [(source_month, service)])
    store_trip_batch(spark, batch, wh.raw_trips)
    finish_loads(spark, wh)
    return read_load_log(spark, wh)


def finish_loads(spark: SparkSession, wh: Warehouse) -> None:
    """Bring gold up to date, log the open load and close it.

    A load that was stopped before its rows were all in the raw table gets no
    log row, as it has to be repeated.  The rows it was about to replace are put
    back, and gold follows the raw table.
    """
    if not table_exists(spark, wh.open_loads) or not table_exists(spark, wh.raw_trips):
        return
    for load in spark.read.schema(OPEN_LOADS).parquet(wh.open_loads).collect():
        month, service = load["source_month"], load["service_type"]
        stored = _slice(read_raw_trips(spark, wh.raw_trips), month, service)
        arrived = stored.where(F.col("ingest_ts") == F.lit(load["load_ts"])).count() == load["raw_rows"]
        if not arrived and load["replaced_rows"]:
            kept = read_table(spark, wh.replaced_trips, REPLACED_TRIPS).where(F.col("replaced_by") == load["load_no"])
            replace_partitions(kept.drop("replaced_by"), wh.raw_trips, SLICE_COLUMNS)
        gold = catch_up_gold(spark, wh)
        if arrived and read_load_log(spark, wh).where(F.col("load_no") == load["load_no"]).isEmpty():
            services = F.broadcast(gold.dim_service_type.where(F.col("service_type") == service))
            in_fact = gold.fact_trips.where(F.col("source_month") == month).join(services, "service_type_key")
            row = (load["load_no"], service, month, load["raw_rows"], load["replaced_rows"], in_fact.count(), gold.fact_trips.count())
            spark.createDataFrame([row], LOAD_LOG).coalesce(1).write.mode("append").parquet(wh.load_log)
    replace_table(spark.createDataFrame([], OPEN_LOADS).coalesce(1), wh.open_loads)


REPLACED_TRIPS = T.StructType([*BRONZE_TRIPS.fields, T.StructField("replaced_by", T.LongType())])


def read_deliveries(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The raw trips of all monthly loads, replaced ones included, unchanged.

    ``load_no`` is the load that brought a row and ``replaced_by`` the one that
    replaced it, NULL for rows still in the raw table.  Rows that came before the
    first monthly load of their slice have load 0.  Only replaced rows are stored twice: the
    others are read from the raw table.
    """
    raw = read_raw_trips(spark, wh.raw_trips)
    loads = read_load_log(spark, wh).select(*SLICE_COLUMNS, "load_no")
    loads = loads.union(loads.select(*SLICE_COLUMNS, F.lit(0)).distinct())
    following = F.lead("load_no").over(Window.partitionBy(*SLICE_COLUMNS).orderBy("load_no"))
    loads = loads.withColumn("replaced_by", following)
    latest = loads.where("replaced_by IS NULL").select(*SLICE_COLUMNS, "load_no")
    current = raw.join(broadcast_if_small(latest), list(SLICE_COLUMNS), "left").select(
        *raw.columns, F.coalesce("load_no", F.lit(0)).alias("load_no"), F.lit(None).cast("bigint").alias("replaced_by")
    )
    if not table_exists(spark, wh.replaced_trips):
        return current
    earlier = read_table(spark, wh.replaced_trips, REPLACED_TRIPS)
    earlier = earlier.join(broadcast_if_small(loads.where("replaced_by IS NOT NULL")), [*SLICE_COLUMNS, "replaced_by"])
    return current.unionByName(earlier)


def raw_trips_as_of(spark: SparkSession, wh: Warehouse, load_no: int) -> DataFrame:
    """The raw trip table as it was right after a monthly load."""
    there = (F.col("load_no") <= load_no) & (F.col("replaced_by").isNull() | (F.col("replaced_by") > load_no))
    return read_deliveries(spark, wh).where(there).select(*BRONZE_TRIPS.fieldNames())


def _slice(trips: DataFrame, source_month: str, service_type: str) -> DataFrame:
    return trips.where((F.col("source_month") == source_month) & (F.col("service_type") == service_type))


def load_delivery(
    spark: SparkSession, source_dir: str, wh: Warehouse, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Load the zone lookup and every feed slice of a delivery folder."""
    load_zone_lookup(spark, spark.read.parquet(table_path(source_dir, ZONE_TABLE)), wh.raw_zones)
    feeds = {service: spark.read.parquet(table_path(source_dir, t)) for service, t in FEED_TABLES.items()}
    return load_trip_slices(spark, feeds, wh.raw_trips, load_ts or utc_now())


def refresh_trip_mart(
    spark: SparkSession, source_dir: str, wh: Warehouse, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Load, clean and model a whole delivery; return monthly trip counts.

    Steps, in dependency order under one load instant: the raw zone lookup,
    every raw trip slice, the silver views, the gold tables and their
    assertions.  The result counts fact trips per pickup year and month.
    """
    load_delivery(spark, source_dir, wh, load_ts)
    views = publish_silver_views(spark, wh)
    gold, _ = build_gold_mart(spark, views["silver_trips"], views["silver_zones"], wh)
    return demand.trips_by_year_month(gold.fact_trips, gold.dim_date)


def quarantine_rejected_trips(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Write the raw rows cleaning drops, with their reasons, and read back."""
    rejected = silver.rejected_trips(raw)
    replace_table(rejected, wh.quarantine, SLICE_COLUMNS)
    # With its schema given, a delivery without rejects reads back as no rows.
    return read_table(spark, wh.quarantine, rejected.schema)

"""Entry points: one callable per query, taking ``(spark, source_dir)``.

``source_dir`` is a delivery folder holding ``yellow_trips``,
``green_trips``, ``green_trips_reissue``, ``taxi_zones`` and
``passenger_manifest`` as Parquet.  Reports run over the delivery's mart,
stored once below the session's shared checkpoint folder (``stored``) and
then read like any warehouse; ``mart`` gives the same tables as lazy plans
over the feeds.  Jobs that store tables write below the shared folder too
and return what they stored, read back.

Loads replayed by these entry points are stamped with fixed instants, so a
rerun over the same delivery reproduces the same tables exactly.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.jobs import ingest as ingest_jobs
from hackney.jobs import mart as mart_jobs
from hackney.jobs import passengers as passenger_jobs
from hackney.jobs.catalog import publish_catalog
from hackney.jobs.ingest import load_trip_slices, load_zone_lookup
from hackney.jobs.layout import read_fact_by_pickup_month, store_dims_by_value, store_fact_by_pickup_month, store_zone_buckets
from hackney.mart import Mart
from hackney.operators.conform import conform_feed
from hackney.plans import audit, connections, demand, districts, fleet, models, money, network, pooling, reissue, restatements, routes, scorecards, silver, surges, trip_times, waits
from hackney.session import fresh_dir, shared_dir
from hackney.plans.gold import Gold, dim_zone
from hackney.sources.feeds import FEED_TABLES, ZONE_TABLE, table_path
from hackney.sources.tables import file_names, touch
from hackney.streaming import feeds as streams

# Load instants stamped by replays: the first delivery, then a re-delivery.
FIRST_LOAD_TS = dt.datetime(2021, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
RELOAD_TS = dt.datetime(2021, 4, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


_marts: dict[tuple, Mart] = {}


def _fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """Length and modification time of every file in the delivery folder."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files = fs.listFiles(path, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


@dataclass(frozen=True)
class StoredMart:
    """A delivery's raw and gold tables, stored once and read back."""

    warehouse: object
    raw_trips: DataFrame
    silver_trips: DataFrame
    silver_zones: DataFrame
    silver_trips_enriched: DataFrame
    rejected_trips: DataFrame
    gold: Gold
    #: Gives the fact partitioned by pickup month, which is stored on first use.
    fact_by_month: Callable[[], DataFrame]

    @cached_property
    def by_month(self) -> Gold:
        """The same gold tables with the fact partitioned by pickup month, for reports on one year."""
        return replace(self.gold, fact_trips=self.fact_by_month())


_stored: dict[tuple, StoredMart] = {}
_stored_lock = threading.Lock()


def _code_digest() -> str:
    """Digest of this library's code, so a stored mart built by another
    version is never reused.  The reference SQL builds nothing and is left out."""
    root = Path(__file__).parent
    h = hashlib.sha1()
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql") and "sql" not in path.relative_to(root).parts:
            h.update(path.relative_to(root).as_posix().encode())
            h.update(path.read_bytes())
    return h.hexdigest()


CODE_DIGEST = _code_digest()


def _published(spark: SparkSession, source_dir: str, purpose: str, build: Callable[[str], None]) -> str:
    """The folder of tables that ``build`` made for a delivery, now or before.

    A build is known by a digest of the delivery's file listing and of this
    library's code.  It goes into a folder of its own, and only a complete one is
    published, by an empty file with the folder's name.  So a stopped build is never
    read, and applications that build at the same time don't meet.
    """
    identity = (source_dir, _fingerprint(spark, source_dir), FIRST_LOAD_TS.isoformat(), CODE_DIGEST)
    index = f"{shared_dir(spark)}/{purpose}-{hashlib.sha1(repr(identity).encode()).hexdigest()[:16]}"
    if names := file_names(spark, index):
        return f"{shared_dir(spark)}/{min(names)}"
    root = fresh_dir(spark, purpose)
    build(root)
    touch(spark, f"{index}/{root.rpartition('/')[2]}")
    return root


def stored(spark: SparkSession, source_dir: str) -> StoredMart:
    """The delivery's mart, built into the shared folder on first use.

    Reports read its stored, partitioned tables instead of deriving them from
    the feeds on every call.
    """

    def build(root: str) -> None:
        wh = mart_jobs.Warehouse(root)
        mart_jobs.load_delivery(spark, source_dir, wh, FIRST_LOAD_TS)
        views = mart_jobs.publish_silver_views(spark, wh, prefix="mart_build_")
        mart_jobs.build_gold_mart(spark, views["silver_trips"], views["silver_zones"], wh, assert_after=False)

    with _stored_lock:
        wh = mart_jobs.Warehouse(_published(spark, source_dir, "mart", build))
        key = (spark.sparkContext.applicationId, wh.root)
        found = _stored.get(key)
        if found is None:
            views = mart_jobs.publish_silver_views(spark, wh, prefix=wh.root.rpartition("/")[2].replace("-", "_") + "_")
            raw = ingest_jobs.read_raw_trips(spark, wh.raw_trips)
            gold = mart_jobs.read_gold(spark, wh)

            def fact_by_month() -> DataFrame:
                with _stored_lock:
                    path = _published(spark, source_dir, "by-month", lambda root: store_fact_by_pickup_month(spark, gold.fact_trips, root))
                return read_fact_by_pickup_month(spark, path)

            found = _stored[key] = StoredMart(
                warehouse=wh,
                raw_trips=raw,
                silver_trips=views["silver_trips"],
                silver_zones=views["silver_zones"],
                silver_trips_enriched=views["silver_trips_enriched"],
                rejected_trips=silver.rejected_trips(raw),
                gold=gold,
                fact_by_month=fact_by_month,
            )
        return found


def mart(spark: SparkSession, source_dir: str) -> Mart:
    """The lazily derived mart of a delivery folder.

    A Mart holds query plans, not data; plans built once are reused for the
    same application and unchanged delivery files, which saves rebuilding
    the wide projections for every query.
    """
    key = (spark.sparkContext.applicationId, source_dir, _fingerprint(spark, source_dir))
    found = _marts.get(key)
    if found is None:
        found = _marts[key] = Mart(spark, source_dir, FIRST_LOAD_TS)
    return found


# Silver and gold models -------------------------------------------------


def build_silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir).silver_trips


def build_silver_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart(spark, source_dir).silver_zones


def build_silver_trips_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir).silver_trips_enriched


def rejected_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir).rejected_trips


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir).gold.dim_date


def build_dim_service_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir).gold.dim_service_type


def build_dim_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir).gold.dim_payment_type


def build_dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir).gold.dim_vendor


def build_dim_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_zone(mart(spark, source_dir).silver_zones)


def build_fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir).gold.fact_trips


# Demand -----------------------------------------------------------------


def trips_by_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return demand.trips_by_month(g.fact_trips, g.dim_date, year)


def trips_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    g = stored(spark, source_dir).gold
    return demand.trips_by_year_month(g.fact_trips, g.dim_date)


def trips_by_service_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return demand.trips_by_service_month(g.fact_trips, g.dim_date, g.dim_service_type, year)


def top_pickup_zones(spark: SparkSession, source_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return demand.top_pickup_zones(g.fact_trips, g.dim_date, g.dim_zone, year, k)


def top_dropoff_zones(spark: SparkSession, source_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return demand.top_dropoff_zones(g.fact_trips, g.dim_date, g.dim_zone, year, k)


def top_boroughs_by_month(spark: SparkSession, source_dir: str, year: int = 2021, n: int = 5) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return demand.top_boroughs_by_month(g.fact_trips, g.dim_date, g.dim_zone, year, n)


def peak_hours_by_weekday(spark: SparkSession, source_dir: str, year: int = 2021, n: int = 5) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return demand.peak_hours_by_weekday(g.fact_trips, year, n)


def weekday_ranking(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return demand.weekday_ranking(g.fact_trips, year)


def hourly_profile_by_service(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return demand.hourly_profile_by_service(g.fact_trips, g.dim_service_type, year)


def zone_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.zone_daily_demand(stored(spark, source_dir).silver_trips)


# Money ------------------------------------------------------------------


def revenue_by_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return money.revenue_by_month(g.fact_trips, g.dim_date, year)


def revenue_by_service_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return money.revenue_by_service_month(g.fact_trips, g.dim_date, g.dim_service_type, year)


def tip_pct_by_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return money.tip_pct_by_month(g.fact_trips, g.dim_date, year)


def tip_pct_by_borough_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return money.tip_pct_by_borough_month(g.fact_trips, g.dim_date, g.dim_zone, year)


def top_zones_by_revenue(spark: SparkSession, source_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return money.top_zones_by_revenue(g.fact_trips, g.dim_date, g.dim_zone, year, k)


def top_zones_by_tip_pct(
    spark: SparkSession, source_dir: str, year: int = 2021, k: int = 10, min_trips: int = 1000
) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return money.top_zones_by_tip_pct(g.fact_trips, g.dim_date, g.dim_zone, year, k, min_trips)


def cash_vs_card(spark: SparkSession, source_dir: str) -> DataFrame:
    g = stored(spark, source_dir).gold
    return money.cash_vs_card(g.fact_trips, g.dim_payment_type)


def payment_mix_by_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return money.payment_mix_by_month(g.fact_trips, g.dim_date, g.dim_payment_type, year)


def vendor_month_summary(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return money.vendor_month_summary(g.fact_trips, g.dim_date, g.dim_vendor, year)


# Durations, distances, speeds -------------------------------------------


def duration_by_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return trip_times.duration_by_month(g.fact_trips, g.dim_date, year)


def distance_by_month(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return trip_times.distance_by_month(g.fact_trips, g.dim_date, year)


def speed_by_borough_band(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return trip_times.speed_by_borough_band(g.fact_trips, g.dim_zone, year)


def duration_percentiles_by_borough(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return trip_times.duration_percentiles_by_borough(g.fact_trips, g.dim_zone, year)


def approx_duration_percentiles_by_borough(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return trip_times.approx_duration_percentiles_by_borough(g.fact_trips, g.dim_zone, year)


def top_zones_by_p90_duration(spark: SparkSession, source_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return trip_times.top_zones_by_p90_duration(g.fact_trips, g.dim_zone, year, k)


def zone_pair_duration_percentiles(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    raw = silver.raw_trips_around_year(stored(spark, source_dir).raw_trips, year)
    return trip_times.zone_pair_duration_percentiles(silver.silver_trips(raw), year)


# Routes -----------------------------------------------------------------


def top_borough_routes(spark: SparkSession, source_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    g = stored(spark, source_dir).by_month
    return routes.top_borough_routes(g.fact_trips, g.dim_zone, year, k)


def borough_route_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    g = stored(spark, source_dir).gold
    return routes.borough_route_matrix(g.fact_trips, g.dim_date, g.dim_zone)


def approx_distinct_routes_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.approx_distinct_routes_by_month(stored(spark, source_dir).silver_trips)


def borough_month_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    g = stored(spark, source_dir).gold
    return scorecards.borough_month_scorecard(g.fact_trips, g.dim_date, g.dim_zone)


# Audits -----------------------------------------------------------------


def off_month_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.off_month_trips(stored(spark, source_dir).silver_trips)


def unknown_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stored(spark, source_dir)
    return audit.unknown_zone_trips(m.silver_trips, m.silver_zones)


def fact_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.fact_duplicate_keys(stored(spark, source_dir).gold.fact_trips)


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.gold_quality_report(stored(spark, source_dir).gold)


def trip_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = stored(spark, source_dir)
    return audit.trip_count_reconciliation(m.raw_trips, m.gold.fact_trips, m.gold.dim_service_type)


# Jobs that store tables -------------------------------------------------
#
# Each run writes below a fresh folder of the session's shared checkpoint
# folder and returns what it stored, read back.


def _warehouse(spark: SparkSession, purpose: str):
    return mart_jobs.Warehouse(fresh_dir(spark, purpose))


def _feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {service: spark.read.parquet(table_path(source_dir, t)) for service, t in FEED_TABLES.items()}


def ingest_trip_feeds(
    spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = FIRST_LOAD_TS
) -> DataFrame:
    """The raw table after a load at ``load_ts``; None stamps the present instant."""
    wh = _warehouse(spark, "ingest")
    return load_trip_slices(spark, _feeds(spark, source_dir), wh.raw_trips, load_ts)


def _loaded_by_month(spark: SparkSession, source_dir: str) -> mart_jobs.Warehouse:
    """A warehouse after every month was loaded on its own, the reissued ones twice; stored once per delivery."""

    def build(root: str) -> None:
        wh = mart_jobs.Warehouse(root)
        load_zone_lookup(spark, spark.read.parquet(table_path(source_dir, ZONE_TABLE)), wh.raw_zones)
        feeds = _feeds(spark, source_dir)
        reissue = spark.read.parquet(table_path(source_dir, "green_trips_reissue"))
        loads = [
            (late, r[0], service, feed)
            for late, service, feed in ((0, "green", feeds["green"]), (0, "yellow", feeds["yellow"]), (1, "green", reissue))
            for r in feed.select("feed_month").distinct().collect()
        ]
        for late, month, service, feed in sorted(loads, key=lambda load: load[:3]):
            load_ts = RELOAD_TS if late else FIRST_LOAD_TS
            batch = feed.where(F.col("feed_month") == month)
            mart_jobs.load_month(spark, batch, wh, service, int(month[:4]), int(month[5:]), load_ts)

    return mart_jobs.Warehouse(_published(spark, source_dir, "monthly", build))


def load_monthly_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load log after every month was loaded on its own, the reissued ones twice."""
    return mart_jobs.read_load_log(spark, _loaded_by_month(spark, source_dir))


def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of these loads changed in the months reported before."""
    wh = _loaded_by_month(spark, source_dir)
    return restatements.monthly_revenue_restatements(mart_jobs.read_deliveries(spark, wh), mart_jobs.read_load_log(spark, wh))


def hourly_fleet_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.hourly_fleet_peak(stored(spark, source_dir).silver_trips)


def cab_waits_between_fares(spark: SparkSession, source_dir: str, max_wait_min: float = 30) -> DataFrame:
    return waits.cab_waits_between_fares(stored(spark, source_dir).silver_trips, max_wait_min)


def fastest_zone_connections(spark: SparkSession, source_dir: str, min_trips: int = 5) -> DataFrame:
    m = stored(spark, source_dir)
    return connections.fastest_zone_connections(m.silver_trips, m.gold.dim_zone, min_trips)


def fare_arithmetic_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.fare_arithmetic(stored(spark, source_dir).silver_trips)


def ride_pooling_potential(spark: SparkSession, source_dir: str, max_wait_s: int = 300) -> DataFrame:
    g = stored(spark, source_dir).gold
    return pooling.ride_pooling_potential(g.fact_trips, g.dim_zone, max_wait_s)


def audit_reissued_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the reissued green feed changes against the first delivery."""
    old, new = (
        conform_feed(spark.read.parquet(table_path(source_dir, table)), "green", load_ts)
        for table, load_ts in ((FEED_TABLES["green"], FIRST_LOAD_TS), ("green_trips_reissue", RELOAD_TS))
    )
    return reissue.reissue_changes(old, new)


def deduplicate_trip_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "unique-fact")
    unique, _, _ = mart_jobs.deduplicate_fact(spark, stored(spark, source_dir).gold, wh)
    return unique


def reload_trip_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table after all feeds and then the reissued one were loaded; stored once per delivery."""

    def build(root: str) -> None:
        load_trip_slices(spark, _feeds(spark, source_dir), f"{root}/raw", FIRST_LOAD_TS)
        reissue = spark.read.parquet(table_path(source_dir, "green_trips_reissue"))
        load_trip_slices(spark, {"green": reissue}, f"{root}/raw", RELOAD_TS)

    return ingest_jobs.read_raw_trips(spark, f"{_published(spark, source_dir, 'reloaded', build)}/raw")


def load_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.load_coverage(reload_trip_slice(spark, source_dir))


def ingest_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "zones")
    return load_zone_lookup(spark, spark.read.parquet(table_path(source_dir, ZONE_TABLE)), wh.raw_zones)


def preview_bronze_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return stored(spark, source_dir).raw_trips.limit(n)


def publish_silver_views(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "silver")
    mart_jobs.load_delivery(spark, source_dir, wh, FIRST_LOAD_TS)
    return mart_jobs.publish_silver_views(spark, wh)["silver_trips_enriched"]


def publish_mart_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_catalog(spark, stored(spark, source_dir).warehouse)


def build_gold_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "gold")
    mart_jobs.load_delivery(spark, source_dir, wh, FIRST_LOAD_TS)
    views = mart_jobs.publish_silver_views(spark, wh)
    gold, _ = mart_jobs.build_gold_mart(spark, views["silver_trips"], views["silver_zones"], wh)
    return gold.fact_trips


def refresh_trip_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_jobs.refresh_trip_mart(spark, source_dir, _warehouse(spark, "mart"), FIRST_LOAD_TS)


def refresh_gold_after_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "regold")
    mart_jobs.refresh_trip_mart(spark, source_dir, wh, FIRST_LOAD_TS)
    reissue = spark.read.parquet(table_path(source_dir, "green_trips_reissue"))
    load_trip_slices(spark, {"green": reissue}, wh.raw_trips, RELOAD_TS)
    slices = [(r[0], "green") for r in reissue.select("feed_month").distinct().collect()]
    gold, _ = mart_jobs.refresh_gold_after_reload(spark, wh, slices)
    return gold.fact_trips


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "quarantine")
    return mart_jobs.quarantine_rejected_trips(spark, stored(spark, source_dir).raw_trips, wh)


def layout_fact_by_pickup_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as the reports on one year read it: each pickup month in a partition of its own."""
    return stored(spark, source_dir).by_month.fact_trips


def layout_zone_buckets(spark: SparkSession, source_dir: str, buckets: int = 8) -> DataFrame:
    table = f"dim_zone_buckets_{uuid.uuid4().hex[:8]}"
    dim = build_dim_zone(spark, source_dir)
    return store_zone_buckets(spark, dim, buckets, table, fresh_dir(spark, "zone_buckets"))


def layout_dims_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    g = stored(spark, source_dir).gold
    _, payment = store_dims_by_value(
        spark,
        g.dim_service_type,
        g.dim_payment_type,
        fresh_dir(spark, "service_by_value"),
        fresh_dir(spark, "payment_by_value"),
    )
    return payment


def clean_passenger_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    manifest = spark.read.parquet(table_path(source_dir, "passenger_manifest"))
    return passenger_jobs.clean_passenger_numbers(spark, manifest, fresh_dir(spark, "passenger_numbers"))


# Streaming loads --------------------------------------------------------


def _feed_paths(source_dir: str) -> dict[str, str]:
    return {service: table_path(source_dir, t) for service, t in FEED_TABLES.items()}


def stream_trip_feeds_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_raw")
    query = streams.stream_feeds_to_raw(spark, _feed_paths(source_dir), f"{root}/raw", f"{root}/checkpoint")
    query.awaitTermination()
    return streams.read_streamed_raw(spark, f"{root}/raw")


def live_gold_mart(spark: SparkSession, source_dir: str, last_month: str = "2021-02") -> DataFrame:
    """The fact after a stream up to ``last_month``, a corrected delivery and a stream of the rest."""
    wh = _warehouse(spark, "live")
    load_zone_lookup(spark, spark.read.parquet(table_path(source_dir, ZONE_TABLE)), wh.raw_zones)
    feeds, checkpoints = _feed_paths(source_dir), f"{wh.root}/checkpoints"
    streams.stream_feeds_into_mart(spark, feeds, wh, f"{checkpoints}/first", last_month=last_month).awaitTermination()
    reissue = spark.read.parquet(table_path(source_dir, "green_trips_reissue"))
    mart_jobs.replace_slices(spark, {"green": reissue}, wh, RELOAD_TS)
    # Months compare as text, so this begins right after the last one.
    rest = streams.stream_feeds_into_mart(spark, feeds, wh, f"{checkpoints}/rest", first_month=f"{last_month}+")
    rest.awaitTermination()
    return mart_jobs.read_gold(spark, wh).fact_trips


def stream_silver_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_silver")
    query = streams.stream_silver_with_quarantine(
        spark, _feed_paths(source_dir), f"{root}/silver", f"{root}/quarantine", f"{root}/checkpoint"
    )
    query.awaitTermination()
    schema = mart(spark, source_dir).silver_trips.schema
    return streams.read_batched(spark, f"{root}/silver", schema)


def stream_hourly_zone_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_hourly")
    query = streams.stream_hourly_zone_counts(spark, _feed_paths(source_dir), f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return streams.current_hourly_counts(spark, f"{root}/counts")


# Network and models -----------------------------------------------------


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.zone_flow_rank(stored(spark, source_dir).silver_trips)


def zone_trading_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return districts.zone_trading_groups(stored(spark, source_dir).silver_trips)


def passenger_survival_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.passenger_survival_model(spark.read.parquet(table_path(source_dir, "passenger_manifest")))


def trip_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.trip_duration_model(stored(spark, source_dir).silver_trips)


def feed_window(trips: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """From the first day of the earliest feed month to the first day after
    the latest feed month."""

    first, last = trips.agg(F.min("source_month"), F.max("source_month")).first()
    start = dt.datetime.strptime(first, "%Y-%m")
    y, m = (int(x) for x in last.split("-"))
    end = dt.datetime(y + (m // 12), m % 12 + 1, 1)
    return start, end


def zone_demand_forecast(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    trips = stored(spark, source_dir).silver_trips
    start, end = feed_window(trips)
    return models.zone_demand_forecast(trips, start, end, days)


def unusual_zone_demand(spark: SparkSession, source_dir: str, min_score: float = 4.0) -> DataFrame:
    trips = stored(spark, source_dir).silver_trips.where("pu_location_id IS NOT NULL")
    return surges.unusual_zone_demand(trips, *feed_window(trips), min_score)


def feed_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.feed_quality_profile(stored(spark, source_dir).raw_trips)


def route_fare_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return money.route_fare_outliers(stored(spark, source_dir).silver_trips)


def feed_quality_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.feed_quality_drift(stored(spark, source_dir).raw_trips)

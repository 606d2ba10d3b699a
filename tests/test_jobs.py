"""Loads, reloads, views and layouts: invariants of the storing jobs."""

import datetime as dt
import os

import pytest

from hackney import runs
from hackney.jobs import mart as mart_jobs
from hackney.jobs.ingest import load_trip_slices, load_zone_lookup, read_raw_trips
from hackney.operators.checks import BatchError
from hackney.plans import gold as gold_models
from hackney.plans import silver as silver_models
from hackney.plans.gold import trip_members
from hackney.sources.feeds import FEED_TABLES, table_path
from hackney.sources.tables import append_partitions, replace_partitions, replace_table
from tests.builders import at, feed, trip

T1 = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2021, 4, 2, tzinfo=dt.timezone.utc)


def slice_counts(raw):
    return {(r[0], r[1]): r[2] for r in raw.groupBy("source_month", "service_type").count().collect()}


def test_reload_replaces_only_its_slice(spark, scratch):
    path = f"{scratch}/raw"
    a = [trip(feed_month="2021-01", fare_amount=float(i)) for i in range(5)]
    b = [trip(feed_month="2021-02") for _ in range(3)]
    load_trip_slices(spark, {"yellow": feed(spark, a + b)}, path, T1)
    raw = load_trip_slices(spark, {"yellow": feed(spark, a[:2])}, path, T2)
    assert slice_counts(raw) == {("2021-01", "yellow"): 2, ("2021-02", "yellow"): 3}
    stamps = {(r[0], r[1]) for r in raw.select("source_month", "ingest_ts").distinct().collect()}
    assert stamps == {("2021-01", dt.datetime(2021, 4, 2)), ("2021-02", dt.datetime(2021, 4, 1))}


def test_rejected_batches_change_nothing(spark, scratch):
    path = f"{scratch}/raw"
    load_trip_slices(spark, {"yellow": feed(spark, [trip()])}, path, T1)
    with pytest.raises(BatchError):
        load_trip_slices(spark, {"yellow": feed(spark, [])}, path, T2)
    with pytest.raises(ValueError):
        load_trip_slices(spark, {"purple": feed(spark, [trip()])}, path, T2)
    assert read_raw_trips(spark, path).count() == 1


def test_rerun_gives_same_rows_apart_from_load_time(spark, scratch):
    path = f"{scratch}/raw"
    rows = [trip(), trip(), trip(feed_month="2021-02")]
    first = load_trip_slices(spark, {"yellow": feed(spark, rows)}, path, T1).drop("ingest_ts").collect()
    second = load_trip_slices(spark, {"yellow": feed(spark, rows)}, path, T2).drop("ingest_ts").collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    assert len(second) == 3


def test_zone_lookup_rejects_bad_ids_and_keeps_old_table(spark, scratch):
    path = f"{scratch}/zones"
    schema = "LocationID long, Borough string, Zone string, service_zone string"
    good = spark.createDataFrame([(1, "A", "x", "N/A"), (2, "Unknown", "y", "z")], schema)
    stored = load_zone_lookup(spark, good, path)
    assert {r["locationid"]: r["service_zone"] for r in stored.collect()} == {1: None, 2: "z"}
    for bad in ([(1, "A", "x", "z"), (1, "B", "y", "z")], [(None, "A", "x", "z")], []):
        with pytest.raises(BatchError):
            load_zone_lookup(spark, spark.createDataFrame(bad, schema), path)
    assert spark.read.parquet(path).count() == 2


def _warehouse_with(spark, scratch, yellow_rows):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    zones = spark.createDataFrame(
        [(1, "Alpha", "Harbor", "core"), (2, "Beta", "Market", "outer")],
        "LocationID long, Borough string, Zone string, service_zone string",
    )
    load_zone_lookup(spark, zones, wh.raw_zones)
    load_trip_slices(spark, {"yellow": feed(spark, yellow_rows)}, wh.raw_trips, T1)
    return wh


def test_views_show_a_reloaded_slice(spark, scratch):
    wh = _warehouse_with(spark, scratch, [trip(), trip(feed_month="2021-02")])
    views = mart_jobs.publish_silver_views(spark, wh, prefix="t1_")
    assert views["silver_trips_enriched"].count() == 2
    load_trip_slices(spark, {"yellow": feed(spark, [trip(feed_month="2021-02")] * 3)}, wh.raw_trips, T2)
    assert spark.table("t1_silver_trips_enriched").count() == 4
    names = {r["pu_zone"] for r in spark.table("t1_silver_trips_enriched").collect()}
    assert names == {"Harbor"}


def test_incremental_gold_equals_full_rebuild(spark, scratch):
    rows = [trip(), trip(feed_month="2021-02", VendorID=2, payment_type=2.0)]
    wh = _warehouse_with(spark, scratch, rows)
    views = mart_jobs.publish_silver_views(spark, wh, prefix="t2_")
    mart_jobs.build_gold_mart(spark, views["silver_trips"], views["silver_zones"], wh)
    # The re-delivered February slice drops vendor 2 and the cash label.
    load_trip_slices(spark, {"yellow": feed(spark, [trip(feed_month="2021-02", tip_amount=1.0)])}, wh.raw_trips, T2)
    gold, report = mart_jobs.refresh_gold_after_reload(spark, wh, [("2021-02", "yellow")])
    full = gold_models.build_gold(
        silver_models.silver_trips(read_raw_trips(spark, wh.raw_trips)), mart_jobs.read_raw_zones(spark, wh).transform(silver_models.silver_zones)
    )
    for name, stored in gold.tables().items():
        expected = full.tables()[name]
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str), name
    assert {r["vendor_id"] for r in gold.dim_vendor.collect()} == {"1"}
    assert report.count() == 16


def test_refresh_restarted_after_a_stop_ends_like_an_uninterrupted_run(spark, scratch, data_root):
    delivery = os.path.join(data_root, "sf0.001")
    straight = mart_jobs.Warehouse(f"{scratch}/straight")
    mart_jobs.refresh_trip_mart(spark, delivery, straight, T1)
    # A run stopped after loading only the yellow feed and writing members.
    stopped = mart_jobs.Warehouse(f"{scratch}/stopped")
    zones = spark.read.parquet(table_path(delivery, "taxi_zones"))
    load_zone_lookup(spark, zones, stopped.raw_zones)
    yellow = spark.read.parquet(table_path(delivery, FEED_TABLES["yellow"]))
    load_trip_slices(spark, {"yellow": yellow}, stopped.raw_trips, T1)
    views = mart_jobs.publish_silver_views(spark, stopped, prefix="stopped_")
    replace_table(trip_members(views["silver_trips"]), stopped.members, ["source_month", "service_type"])
    mart_jobs.refresh_trip_mart(spark, delivery, stopped, T1)
    a, b = mart_jobs.read_gold(spark, straight), mart_jobs.read_gold(spark, stopped)
    for name, table in a.tables().items():
        assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, b.tables()[name].collect()), key=str), name
    assert sorted(map(tuple, read_raw_trips(spark, straight.raw_trips).collect()), key=str) == sorted(
        map(tuple, read_raw_trips(spark, stopped.raw_trips).collect()), key=str
    )


def test_reports_on_a_year_read_only_its_months(spark, sf001):
    report = runs.duration_by_month(spark, sf001)
    plan = spark._jvm.PythonSQLUtils.explainString(report._jdf.queryExecution(), "formatted")
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "pickup_month" in filters and "202101" in filters and "202112" in filters


def test_partitions_are_written_side_by_side(spark, scratch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(name), []

    class Watched:
        """A table that notes the setting when its writer is used."""

        sparkSession = spark

        def __init__(self, writer):
            self.writer = writer

        def __getattr__(self, method):
            def call(*args):
                during.append((method, spark.conf.get(name)))
                out = getattr(self.writer, method)(*args)
                return out if out is None else Watched(out)

            return call

        @property
        def write(self):
            return Watched(self.writer)

    df = spark.range(0, 100, 1, 1).selectExpr("id", "id % 20 AS part")
    for i, store in enumerate((replace_table, replace_partitions, append_partitions)):
        store(Watched(df.write), f"{scratch}/side{i}", ["part"])
        assert dict(during)["parquet"] != "0" and spark.conf.get(name) == before
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/side{i}").collect())) == [(n, n % 20) for n in range(100)]

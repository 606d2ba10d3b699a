"""Changes of stored tables: stopped runs, streams beside reloads, monthly loads."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from hackney import runs
from hackney.__main__ import main
from hackney.jobs import mart as mart_jobs
from hackney.jobs.ingest import load_trip_slices, load_zone_lookup, read_raw_trips
from hackney.operators.checks import BatchError
from hackney.plans import audit, silver
from hackney.plans.fleet import hourly_fleet_peak
from hackney.schemas import BRONZE_TRIPS
from hackney.session import shared_dir
from hackney.sources.feeds import FEED_TABLES, ZONE_TABLE, table_path
from hackney.streaming import feeds as streams
from tests.builders import ZONE_ROWS, at, feed, trip

T1 = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2021, 4, 2, tzinfo=dt.timezone.utc)
ZONES = "LocationID long, Borough string, Zone string, service_zone string"


def load_zones(spark, wh, ids):
    rows = [(i, "B", f"zone {i}", "S") for i in ids]
    load_zone_lookup(spark, spark.createDataFrame(rows, ZONES), wh.raw_zones)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def rebuilt(spark, wh, root):
    other = mart_jobs.Warehouse(root)
    zones = silver.silver_zones(mart_jobs.read_raw_zones(spark, wh))
    gold, _ = mart_jobs.build_gold_mart(spark, silver.silver_trips(read_raw_trips(spark, wh.raw_trips)), zones, other)
    return {name: rows(df) for name, df in gold.tables().items()}


WRITES = ("replace_table", "replace_partitions")


@pytest.mark.parametrize("stop_after", range(9))
def test_a_stopped_refresh_run_again_equals_a_rebuild(spark, scratch, monkeypatch, stop_after):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    load_zones(spark, wh, [1, 2])
    load_trip_slices(spark, {"yellow": feed(spark, [trip(), trip(PULocationID=9)])}, wh.raw_trips, T1)
    mart_jobs.refresh_gold_after_reload(spark, wh, [("2021-01", "yellow")])
    load_trip_slices(spark, {"green": feed(spark, [trip(), trip(), trip()])}, wh.raw_trips, T2)
    done = []

    def stopping(write):
        def run(*args, **kwargs):
            if len(done) == stop_after:
                raise InterruptedError
            done.append(write(*args, **kwargs))

        return run

    with monkeypatch.context() as patch:
        for name in WRITES:
            patch.setattr(mart_jobs, name, stopping(getattr(mart_jobs, name)))
        with pytest.raises(InterruptedError):
            mart_jobs.refresh_gold_after_reload(spark, wh, [("2021-01", "green")])
    gold, _ = mart_jobs.refresh_gold_after_reload(spark, wh, [("2021-01", "green")])
    assert {name: rows(df) for name, df in gold.tables().items()} == rebuilt(spark, wh, f"{scratch}/other")


def test_a_new_zone_reaches_older_slices(spark, scratch):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    load_zones(spark, wh, [1, 2])
    load_trip_slices(spark, {"yellow": feed(spark, [trip(PULocationID=9)])}, wh.raw_trips, T1)
    mart_jobs.refresh_gold_after_reload(spark, wh, [("2021-01", "yellow")])
    load_zones(spark, wh, [1, 2, 9])
    load_trip_slices(spark, {"yellow": feed(spark, [trip(feed_month="2021-02")])}, wh.raw_trips, T1)
    gold, _ = mart_jobs.refresh_gold_after_reload(spark, wh, [("2021-02", "yellow")])
    assert gold.fact_trips.where("pu_location_key IS NULL").count() == 0


def test_streams_and_reloads_share_the_raw_table(spark, scratch):
    raw, landing, checkpoint = f"{scratch}/raw", f"{scratch}/in", f"{scratch}/checkpoint"
    load_trip_slices(spark, {"yellow": feed(spark, [trip(), trip()])}, raw, T1)

    def deliver(trips):
        feed(spark, trips).coalesce(1).write.mode("append").parquet(landing)
        streams.stream_feeds_to_raw(spark, {"green": landing}, raw, checkpoint).awaitTermination()
        return {(r[0], r[1]): r[2] for r in read_raw_trips(spark, raw).groupBy("source_month", "service_type").count().collect()}

    assert deliver([trip(), trip(), trip()]) == {("2021-01", "yellow"): 2, ("2021-01", "green"): 3}
    load_trip_slices(spark, {"green": feed(spark, [trip()])}, raw, T2)
    assert deliver([trip(feed_month="2021-02"), trip()]) == {
        ("2021-01", "yellow"): 2,
        ("2021-01", "green"): 2,
        ("2021-02", "green"): 1,
    }


def test_a_replayed_batch_is_not_repeated(spark, scratch):
    raw = f"{scratch}/raw"
    load_trip_slices(spark, {"yellow": feed(spark, [trip(), trip()])}, raw, T1)
    load_trip_slices(spark, {"yellow": feed(spark, [trip(), trip(), trip()])}, f"{scratch}/batch", T2)
    batch = read_raw_trips(spark, f"{scratch}/batch")
    for _ in range(2):
        streams.append_once(batch, raw)
        assert read_raw_trips(spark, raw).count() == 5


def test_clean_deliveries_have_no_rejects(spark, scratch):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    raw = load_trip_slices(spark, {"yellow": feed(spark, [trip()])}, wh.raw_trips, T1)
    assert mart_jobs.quarantine_rejected_trips(spark, raw, wh).count() == 0
    landing = f"{scratch}/in"
    feed(spark, [trip()]).write.parquet(landing)
    paths = [f"{scratch}/{name}" for name in ("good", "bad", "checkpoint")]
    streams.stream_silver_with_quarantine(spark, {"yellow": landing}, *paths).awaitTermination()
    assert streams.read_batched(spark, paths[1], silver.rejected_trips(raw).schema).count() == 0


def test_monthly_loads_are_logged(spark, scratch):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    load_zones(spark, wh, [1, 2])
    mart_jobs.load_month(spark, feed(spark, [trip(), trip(trip_distance=-1.0)]), wh, " Yellow ", 2021, 1, T1)
    with pytest.raises(BatchError):
        mart_jobs.load_month(spark, feed(spark, []), wh, "yellow", 2021, 2, T1)
    mart_jobs.load_month(spark, feed(spark, [trip(), trip(), trip()]), wh, "green", 2021, 1, T1)
    log = mart_jobs.load_month(spark, feed(spark, [trip()]), wh, "green", 2021, 1, T2)
    assert [tuple(r) for r in log.collect()] == [
        (1, "yellow", "2021-01", 2, 0, 1, 1),
        (2, "green", "2021-01", 3, 0, 3, 4),
        (3, "green", "2021-01", 1, 3, 1, 2),
    ]


def test_a_load_counts_only_its_month_for_the_assertions(spark, scratch, monkeypatch):
    wh, counted, count = mart_jobs.Warehouse(f"{scratch}/wh"), [], audit.fact_counts
    load_zones(spark, wh, [1, 2])

    def noting(fact):
        counted.append({r[0] for r in fact.select("source_month").distinct().collect()})
        return count(fact)

    with monkeypatch.context() as patch:
        patch.setattr(audit, "fact_counts", noting)
        for service, month, trips in (("yellow", 1, 2), ("yellow", 2, 3), ("yellow", 1, 4), ("green", 2, 2)):
            mart_jobs.load_month(spark, feed(spark, [trip()] * trips), wh, service, 2021, month, T1)
    # The first green trips move the key of the other service, so the last load rewrites the whole fact.
    assert counted == [{"2021-01"}, {"2021-02"}, {"2021-01"}, {"2021-01", "2021-02"}]
    report = rows(spark.read.parquet(f"{wh.root}/quality/gold_assertions"))
    assert report == rows(audit.gold_quality_report(mart_jobs.read_gold(spark, wh)))
    assert ("fact_trips", "trip_fact_key", "unique", 3, False) in report and len(report) == 16


def test_each_trip_once(spark, scratch):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    load_zones(spark, wh, [1, 2])
    copies = [trip(), trip(), trip(tolls_amount=3.0), trip(fare_amount=77.0)]
    load_trip_slices(spark, {"yellow": feed(spark, copies)}, wh.raw_trips, T1)
    gold, _ = mart_jobs.refresh_gold_after_reload(spark, wh, [("2021-01", "yellow")])
    unique, surplus, report = mart_jobs.deduplicate_fact(spark, gold, wh)
    assert unique.count() == 2 and surplus.count() == 2
    assert rows(unique.union(surplus)) == rows(gold.fact_trips)
    assert report.count() == 16


def test_drift_needs_the_month_before(spark, scratch):
    trips = [trip(feed_month=m, passenger_count=p) for m, p in (("2021-01", 1.0), ("2021-03", None), ("2021-04", 1.0))]
    raw = load_trip_slices(spark, {"yellow": feed(spark, trips)}, f"{scratch}/raw", T1)
    assert raw.columns == BRONZE_TRIPS.fieldNames()
    drift = {r["source_month"]: r for r in audit.feed_quality_drift(raw).where("field = 'passenger_count'").collect()}
    assert drift["2021-03"]["previous_null_pct"] is None and not drift["2021-03"]["flagged"]
    assert drift["2021-04"]["previous_null_pct"] == 100 and drift["2021-04"]["flagged"]


def test_cabs_under_way(spark):
    trips = [
        ("y", at(8, 30), at(11, 15)),
        ("y", at(8, 45), at(9)),
        ("y", at(9), at(9, 30)),
        ("y", at(9, 10), at(9, 10)),
        ("g", at(23, 59), at(0, 1, day=4)),
    ]
    df = spark.createDataFrame(trips, "service_type string, pickup_at timestamp_ntz, dropoff_at timestamp_ntz")
    got = {(r[0], r[1]): (r[2], round(r[3] * 60)) for r in hourly_fleet_peak(df).collect()}
    assert got == {
        ("y", at(8)): (2, 45),
        ("y", at(9)): (2, 90),
        ("y", at(10)): (1, 60),
        ("y", at(11)): (1, 15),
        ("g", at(23)): (1, 1),
        ("g", at(0, day=4)): (1, 1),
    }


@pytest.mark.parametrize("stop_after", [1, 2, 3, 6, 9])
def test_a_stopped_load_is_made_good_by_the_next_month(spark, scratch, monkeypatch, stop_after):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    load_zones(spark, wh, [1, 2])
    mart_jobs.load_month(spark, feed(spark, [trip(), trip()]), wh, "yellow", 2021, 1, T1)
    done = []

    def stopping(write):
        def run(*args, **kwargs):
            if len(done) == stop_after:
                raise InterruptedError
            done.append(write(*args, **kwargs))
            return done[-1]

        return run

    february = feed(spark, [trip(feed_month="2021-02")] * 3)
    with monkeypatch.context() as patch:
        for name in (*WRITES, "mark_behind", "store_trip_batch"):
            patch.setattr(mart_jobs, name, stopping(getattr(mart_jobs, name)))
        try:
            mart_jobs.load_month(spark, february, wh, "green", 2021, 2, T1)
            stopped = False
        except InterruptedError:
            stopped = True
    # Without its rows in the raw table, the load has to be repeated; else the next month completes it.
    loaded = mart_jobs.read_raw_trips(spark, wh.raw_trips).where("source_month = '2021-02'").count() > 0
    log = mart_jobs.load_month(spark, feed(spark, [trip(feed_month="2021-03")]), wh, "yellow", 2021, 3, T2)
    gold = mart_jobs.read_gold(spark, wh)
    assert {name: rows(df) for name, df in gold.tables().items()} == rebuilt(spark, wh, f"{scratch}/other")
    expected = [(1, "yellow", "2021-01", 2, 0, 2, 2)]
    if loaded:
        expected.append((2, "green", "2021-02", 3, 0, 3, 5))
    expected.append((len(expected) + 1, "yellow", "2021-03", 1, 0, 1, 6 if loaded else 3))
    assert [tuple(r) for r in log.collect()] == expected
    assert stopped or loaded


def test_the_load_command(spark, scratch, monkeypatch):
    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", lambda _: spark)
    feed(spark, [trip(), trip()]).drop("feed_month").write.parquet(f"{scratch}/green_tripdata_2021-02.parquet")
    spark.createDataFrame([(1, "B", "Z", "S"), (2, "B", "Y", "S")], ZONES).write.parquet(f"{scratch}/zones")
    options = ["load", "--feeds", scratch, "--warehouse", f"{scratch}/wh", "--service", "Green", "--month", "2"]
    with pytest.raises(SystemExit):
        main(options)
    assert main([*options, "--zones", f"{scratch}/zones"]) == main(options) == 0
    log = mart_jobs.read_load_log(spark, mart_jobs.Warehouse(f"{scratch}/wh"))
    assert [tuple(r) for r in log.collect()] == [(1, "green", "2021-02", 2, 0, 2, 2), (2, "green", "2021-02", 2, 2, 2, 2)]


@pytest.mark.parametrize("stop_in", ["append_once", "catch_up_gold"])
def test_a_live_mart_equals_a_rebuild_in_every_phase(spark, scratch, monkeypatch, stop_in):
    wh, landing = mart_jobs.Warehouse(f"{scratch}/wh"), f"{scratch}/in"
    load_zones(spark, wh, [1, 2])

    def arrive(service, trips, phase):
        """Stream new trips; the first try stops after the write named by ``stop_in``."""
        feed(spark, trips).coalesce(1).write.mode("append").parquet(f"{landing}/{service}")
        paths, checkpoint = {service: f"{landing}/{service}"}, f"{scratch}/checkpoint-{service}"
        if stop_in:
            write = getattr(streams, stop_in)

            def stopped(*args):
                write(*args)
                raise InterruptedError

            with monkeypatch.context() as patch:
                patch.setattr(streams, stop_in, stopped)
                with pytest.raises(StreamingQueryException):
                    streams.stream_feeds_into_mart(spark, paths, wh, checkpoint).awaitTermination()
        streams.stream_feeds_into_mart(spark, paths, wh, checkpoint).awaitTermination()
        check(phase)

    def check(phase):
        gold = mart_jobs.read_gold(spark, wh)
        assert {name: rows(df) for name, df in gold.tables().items()} == rebuilt(spark, wh, f"{scratch}/other{phase}")
        return gold.fact_trips.count()

    arrive("yellow", [trip(), trip(), trip(feed_month="2021-02")], 1)
    # A service seen for the first time moves the key of the other one.
    arrive("green", [trip(), trip(PULocationID=9)], 2)
    mart_jobs.replace_slices(spark, {"green": feed(spark, [trip(), trip(), trip()])}, wh, T2)
    assert check(3) == 6
    arrive("yellow", [trip(), trip(feed_month="2021-03")], 4)
    assert check(5) == 8


def new_folders(spark, purpose, act):
    """The folders for a purpose that ``act`` made below the shared one."""
    root = Path(shared_dir(spark).removeprefix("file://"))
    before = set(root.glob(f"{purpose}-*"))
    act()
    return sorted(set(root.glob(f"{purpose}-*")) - before)


def test_only_repeated_trips_are_compared(spark, scratch):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    load_zones(spark, wh, [1, 2])
    others = [trip(fare_amount=float(i)) for i in range(1, 6)]
    load_trip_slices(spark, {"yellow": feed(spark, [trip(), trip(), *others])}, wh.raw_trips, T1)
    gold, _ = mart_jobs.refresh_gold_after_reload(spark, wh, [("2021-01", "yellow")])
    kept = []
    folders = new_folders(spark, "repeated-trips", lambda: kept.append(mart_jobs.deduplicate_fact(spark, gold, wh)))
    unique, surplus, _ = kept[0]
    assert unique.count() == 6 and surplus.count() == 1
    assert [spark.read.parquet(str(f)).count() for f in folders] == [1]


def test_the_fact_is_stored_by_month_only_for_reports_that_read_it_so(spark, scratch):
    delivery = f"{scratch}/delivery"
    for table in FEED_TABLES.values():
        feed(spark, [trip()]).write.parquet(table_path(delivery, table))
    zones = spark.createDataFrame(ZONE_ROWS, "LocationID long, Borough string, Zone string, service_zone string")
    zones.write.parquet(table_path(delivery, ZONE_TABLE))
    assert new_folders(spark, "by-month", lambda: runs.zone_daily_demand(spark, delivery).count()) == []
    assert new_folders(spark, "by-month", lambda: runs.trips_by_month(spark, delivery).count()) != []
    assert new_folders(spark, "by-month", lambda: runs.revenue_by_month(spark, delivery).count()) == []

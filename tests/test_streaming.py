"""Streaming loads: restart without loss or repeats, counts equal batch."""

import os

from pyspark.sql import functions as F

from hackney.jobs.ingest import prepare_trip_batch
from hackney.mart import Mart
from hackney.plans import silver as silver_models
from hackney.schemas import BRONZE_TRIPS, SLICE_COLUMNS
from hackney.sources.tables import create_table_if_missing
from hackney.streaming import feeds as streams
from tests.builders import LOAD_TS


def _landing(spark, source_dir, scratch, parts=4):
    """Copy each feed into a landing folder as several files, in file order."""
    landing = {}
    for service, table in (("yellow", "yellow_trips"), ("green", "green_trips")):
        df = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
        folder = os.path.join(scratch, "landing", table)
        df.repartition(parts).write.parquet(folder)
        landing[service] = folder
    return landing


def _hide_files(folder, keep):
    """Move all but ``keep`` data files aside, returning them to restore later."""
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    held = os.path.join(folder + "_later")
    os.makedirs(held, exist_ok=True)
    for f in files[keep:]:
        os.rename(os.path.join(folder, f), os.path.join(held, f))
    return held


def _restore(folder, held):
    for f in os.listdir(held):
        os.rename(os.path.join(held, f), os.path.join(folder, f))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_raw_stream_survives_restart(spark, sf001, scratch):
    landing = _landing(spark, sf001, scratch)
    raw, ck = os.path.join(scratch, "raw"), os.path.join(scratch, "ck")
    held = _hide_files(landing["yellow"], 2)
    streams.stream_feeds_to_raw(spark, landing, raw, ck).awaitTermination()
    first = streams.read_streamed_raw(spark, raw).count()
    _restore(landing["yellow"], held)
    streams.stream_feeds_to_raw(spark, landing, raw, ck).awaitTermination()
    streams.stream_feeds_to_raw(spark, landing, raw, ck).awaitTermination()
    got = streams.read_streamed_raw(spark, raw).drop("ingest_ts")
    feeds = {s: spark.read.parquet(p) for s, p in landing.items()}
    expected = prepare_trip_batch(feeds, LOAD_TS).drop("ingest_ts")
    assert 0 < first < got.count()
    assert _bag(got) == _bag(expected)


def test_silver_stream_and_quarantine(spark, sf001, scratch):
    landing = _landing(spark, sf001, scratch, parts=3)
    root = os.path.join(scratch, "s")
    q = streams.stream_silver_with_quarantine(spark, landing, f"{root}/silver", f"{root}/bad", f"{root}/ck")
    q.awaitTermination()
    m = Mart(spark, sf001, LOAD_TS, validate_zones=False)
    got = streams.read_batched(spark, f"{root}/silver", m.silver_trips.schema).drop("ingest_ts")
    assert _bag(got) == _bag(m.silver_trips.drop("ingest_ts"))
    bad = streams.read_batched(spark, f"{root}/bad", m.rejected_trips.schema)
    assert _bag(bad) == _bag(m.rejected_trips)


def test_hourly_counts_equal_batch_counts(spark, sf001, scratch):
    landing = _landing(spark, sf001, scratch, parts=3)
    root = os.path.join(scratch, "h")
    held = _hide_files(landing["green"], 1)
    streams.stream_hourly_zone_counts(spark, landing, f"{root}/out", f"{root}/ck").awaitTermination()
    _restore(landing["green"], held)
    streams.stream_hourly_zone_counts(spark, landing, f"{root}/out", f"{root}/ck").awaitTermination()
    got = streams.current_hourly_counts(spark, f"{root}/out")
    trips = silver_models.silver_trips(Mart(spark, sf001, LOAD_TS, validate_zones=False).bronze_trips)
    expected = trips.groupBy(F.date_trunc("hour", "pickup_at").alias("window_start"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    assert _bag(got.select("window_start", "pu_location_id", "trips")) == _bag(expected)


def test_batches_are_not_held_in_memory(spark, sf001, scratch, monkeypatch):
    paths = {"green": f"{sf001}/green_trips.parquet"}
    batch = prepare_trip_batch({"green": spark.read.parquet(paths["green"])}, LOAD_TS)
    monkeypatch.setattr(type(batch), "persist", lambda *_: (_ for _ in ()).throw(AssertionError("held in memory")))
    create_table_if_missing(spark, f"{scratch}/once/raw", BRONZE_TRIPS, SLICE_COLUMNS)
    for _ in range(2):
        streams.append_once(batch, f"{scratch}/once/raw")
    assert streams.read_streamed_raw(spark, f"{scratch}/once/raw").count() == batch.count()
    query = streams.stream_silver_with_quarantine(spark, paths, f"{scratch}/once/silver", f"{scratch}/once/bad", f"{scratch}/once/at")
    query.awaitTermination()
    assert query.exception() is None

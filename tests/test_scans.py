"""Large trip tables are read in small parts, so work and memory of a task stay bounded."""

import uuid

import pytest

from hackney.plans.connections import fastest_zone_connections
from hackney.sources import tables


@pytest.fixture()
def trips(spark, scratch, monkeypatch):
    """Made-up trips in one file of many row groups, which Spark would read in one task."""
    rows = spark.range(0, 6000, 1, 1).selectExpr(
        "'yellow' AS service_type", "'2021-01' AS source_month", "1 AS vendor_id", "1.0 AS payment_type", "1.0 AS passenger_count",
        "TIMESTAMP_NTZ '2021-01-03 08:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) AS pickup_at",
        "TIMESTAMP_NTZ '2021-01-03 08:20:00' + make_interval(0, 0, 0, 0, 0, 0, id + id % 7) AS dropoff_at",
        "CAST(id % 3 AS int) AS pu_location_id", "CAST(id % 4 AS int) AS do_location_id", "CAST(id % 11 AS decimal(18,4)) AS trip_distance",
        "10.0 AS fare_amount", "1.0 AS tip_amount", "11.0 AS total_amount", "20 + (id % 7) / 60D AS trip_duration_min",
    )
    rows.write.option("parquet.block.size", 1024).parquet(f"{scratch}/trips")
    monkeypatch.setattr(tables, "ROW_GROUP", 4096)
    return spark.read.parquet(f"{scratch}/trips")


def most_tasks(spark, work):
    """The tasks of the largest stage."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, group)
    work()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_tables_are_stored_from_small_parts(spark, scratch, trips):
    assert most_tasks(spark, lambda: tables.replace_table(trips, f"{scratch}/copy")) > 8
    assert spark.read.parquet(f"{scratch}/copy").exceptAll(trips).isEmpty()


def test_connections_are_counted_in_small_parts(spark, trips):
    zones = spark.range(4).selectExpr("CAST(id AS int) AS location_id", "'b' AS borough", "'z' AS zone")
    assert most_tasks(spark, lambda: fastest_zone_connections(trips, zones)) > 8


def test_a_sessions_smaller_parts_stay(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    for given, used in (("2k", 2048), ("1gb", tables.ROW_GROUP), ("70000", 70000)):
        spark.conf.set(name, given)
        with tables.small_scans(spark):
            assert int(spark.conf.get(name)) == used
        assert spark.conf.get(name) == given
    spark.conf.set(name, before)

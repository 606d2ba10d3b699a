"""Readers of delivered files, and the physical plans of the queries."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hackney import runs
from hackney.plans import demand
from hackney.jobs.passengers import clean_passenger_csv
from hackney.sources import tables
from hackney.sources.feeds import monthly_feed_path, read_zone_file, scan_monthly_feed


def test_zone_csv_tokens_and_blanks(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    # A made-up lookup file with padded, mixed-case headers and missing tokens.
    with open(path, "w") as f:
        f.write(' LocationID ,Borough,Zone, service_zone\n1,Unknown,N/A, Core \n2,NA,"Pier, North",\n')
    rows = {r["locationid"]: tuple(r)[1:] for r in read_zone_file(spark, path, "csv").collect()}
    assert rows == {1: ("Unknown", None, " Core "), 2: (None, "Pier, North", None)}


def test_monthly_feed_by_name(spark, scratch, sf001):
    assert monthly_feed_path("/x/", " Green ", 2021, 2) == "/x/green_tripdata_2021-02.parquet"
    with pytest.raises(ValueError):
        monthly_feed_path("/x", "blue", 2021, 1)
    src = spark.read.parquet(os.path.join(sf001, "green_trips.parquet")).drop("feed_month")
    src.write.parquet(os.path.join(scratch, "green_tripdata_2021-02.parquet"))
    df = scan_monthly_feed(spark, scratch, "green", 2021, "2")
    assert {r[0] for r in df.select("feed_month").distinct().collect()} == {"2021-02"}


def test_passenger_csv_cleanup(spark, scratch):
    src = os.path.join(scratch, "passengers.csv")
    # Made-up passengers: two ages missing, one fare missing.
    with open(src, "w") as f:
        f.write("PassengerId,Survived,Pclass,Name,Age,SibSp,Parch,Fare\n")
        f.write('1,0,3,"Doe, Mr. A",22,1,0,7.25\n2,1,1,"Roe, Mrs. B",,1,0,71.28\n')
        f.write('3,1,3,"Poe, Miss. C",26,0,0,\n4,1,1,"Loe, Mrs. D",35,1,0,53.1\n5,0,3,"Moe, Mr. E",,0,0,8.05\n')
    out = clean_passenger_csv(spark, src, os.path.join(scratch, "out"))
    assert out.columns == ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]
    ages = sorted(r["Age"] for r in out.collect())
    assert ages == [22.0, 26.0, 26.0, 26.0, 35.0]
    assert sorted(r["Fare"] for r in out.collect()) == [7.25, 8.05, 53.1, 53.1, 71.28]


REPORTS = [
    "trips_by_month",
    "top_pickup_zones",
    "top_boroughs_by_month",
    "tip_pct_by_borough_month",
    "speed_by_borough_band",
    "duration_percentiles_by_borough",
    "top_borough_routes",
    "cash_vs_card",
    "borough_month_scorecard",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm_and_join_map_side(spark, sf001, name):
    plan = getattr(runs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def _scan_filters(df):
    """PushedFilters of every file scan in the physical plan."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    found = []
    for i in range(scans.size()):
        pushed = scans.apply(i).metadata().get("PushedFilters")
        if pushed.isDefined():
            found.append(pushed.get())
    return found


def test_year_filter_reaches_the_scan(spark, sf001):
    lazy = runs.mart(spark, sf001).gold
    filters = " ".join(_scan_filters(demand.trips_by_month(lazy.fact_trips, lazy.dim_date)))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2021-01-01T00:00)" in filters
    assert "LessThan(lpep_pickup_datetime,2022-01-01T00:00)" in filters
    stored = " ".join(_scan_filters(runs.trips_by_month(spark, sf001)))
    assert "GreaterThanOrEqual(pickup_at,2021-01-01T00:00)" in stored


@pytest.mark.parametrize("write", [tables.replace_table, tables.replace_partitions, tables.append_partitions])
def test_stored_tables_are_compressed_in_small_row_groups(spark, scratch, monkeypatch, write):
    monkeypatch.setattr(tables, "ROW_GROUP", 1 << 20)
    rows = spark.range(300_000, numPartitions=1).select("id", F.md5(F.col("id").cast("string")).alias("key"), F.lit(1).alias("part"))
    write(rows, f"{scratch}/table", ["part"])
    (file,) = Path(scratch).rglob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert stored.num_row_groups > 3
    assert stored.row_group(0).column(1).compression == "ZSTD"

"""Laws that tie the queries together over a whole delivery."""

import os

import pytest
from pyspark.sql import functions as F

from hackney import runs
from hackney.__main__ import main


def _total(df, column="total_trips"):
    return df.agg(F.sum(column)).first()[0]


def test_counts_agree_across_queries(spark, sf001):
    m = runs.stored(spark, sf001)
    assert m.gold.fact_trips.count() == m.silver_trips.count()
    monthly = _total(runs.trips_by_month(spark, sf001))
    assert _total(runs.trips_by_service_month(spark, sf001)) == monthly
    assert _total(runs.weekday_ranking(spark, sf001)) == monthly
    assert _total(runs.hourly_profile_by_service(spark, sf001)) == monthly
    all_years = _total(runs.trips_by_year_month(spark, sf001))
    assert all_years == m.gold.fact_trips.count()
    recon = runs.trip_count_reconciliation(spark, sf001).collect()
    assert all(r["raw_rows"] == r["rejected_rows"] + r["silver_rows"] for r in recon)
    assert all(r["fact_rows"] == r["silver_rows"] for r in recon)
    assert sum(r["rejected_rows"] for r in recon) == runs.rejected_trip_rows(spark, sf001).count()


def test_command_line_report(spark, sf001, capsys):
    assert main(["report", "trips_by_month", "--source", sf001, "--rows", "5"]) == 0
    assert "total_trips" in capsys.readouterr().out


def _listing(spark, path):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(p, True)
    out = set()
    while files.hasNext():
        st = files.next()
        out.add((st.getPath().toString(), st.getModificationTime()))
    return out


def _stop(*_):
    raise InterruptedError

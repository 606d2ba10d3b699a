"""Planted surges, and what repeated loads change in earlier figures; all trips are made up."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from hackney.jobs import mart as mart_jobs
from hackney.jobs.ingest import read_raw_trips
from hackney.plans.restatements import monthly_revenue_restatements
from hackney.plans.surges import unusual_zone_demand
from tests.builders import at, feed, trip
from tests.test_refresh import T1, T2, load_zones, rows


def test_planted_surges_are_found_and_quiet_weeks_are_not(spark):
    start, end = at(0, day=1), at(0, day=1, month=3)
    trips = []
    for day in range(59):
        for hour in range(24):
            here = start + dt.timedelta(days=day, hours=hour)
            busy = {at(9, day=20): 80, at(9, day=21): 0}.get(here, 20 + day % 3 if hour == 9 else 0)
            trips += [(7, here + dt.timedelta(minutes=i % 60)) for i in range(busy)]
    trips += [(8, at(23, 59, day=31)), (None, at(9)), (7, at(9, year=2009))] + [(8, at(4, day=5))] * 5
    df = spark.createDataFrame(trips, "pu_location_id int, pickup_at timestamp_ntz")
    got = unusual_zone_demand(df, start, end).orderBy("pu_location_id", "hour_start").collect()
    assert [tuple(r)[:3] for r in got] == [(7, at(9, day=20), 80), (7, at(9, day=21), 0), (8, at(4, day=5), 5)]
    assert got[0]["score"] > 12 and got[1]["score"] < -4 and got[2]["score"] == 5
    with pytest.raises(ValueError):
        unusual_zone_demand(df, start, end, 0)


def figures(fact):
    months = {}
    for pickup_at, amount in fact.select("pickup_at", "total_amount").collect():
        trips, revenue = months.get(f"{pickup_at:%Y-%m}", (0, Decimal(0)))
        months[f"{pickup_at:%Y-%m}"] = trips + 1, revenue + (amount or 0)
    return months


def test_restatements_and_earlier_tables_equal_what_each_load_left(spark, scratch):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    load_zones(spark, wh, [1, 2])
    late = trip(tpep_pickup_datetime=at(8, month=2), tpep_dropoff_datetime=at(9, month=2))
    loads = [
        ("yellow", 1, [trip(), trip(), late, trip(total_amount=None), trip(trip_distance=-1.0)], T1),
        ("green", 1, [trip(total_amount=-1.0)], T1),
        ("green", 2, [late, late], T1),
        ("yellow", 1, [trip(), trip(total_amount=30.0), late], T2),
        ("yellow", 1, [trip(), trip(total_amount=30.0), late], T2),
        ("green", 2, [trip(trip_distance=-1.0)], T2),
    ]
    expected, before, tables = [], {}, []
    for number, (service, month, trips, load_ts) in enumerate(loads, 1):
        mart_jobs.load_month(spark, feed(spark, trips), wh, service, 2021, month, load_ts)
        after = figures(mart_jobs.read_gold(spark, wh).fact_trips)
        for m in sorted({*before, *after}):
            old, new = before.get(m, (0, 0)), after.get(m, (0, 0))
            if old != new:
                expected.append((number, service, f"2021-{month:02d}", m, old[0], new[0], old[1], new[1]))
        before = after
        tables.append(rows(read_raw_trips(spark, wh.raw_trips)))
    got = monthly_revenue_restatements(mart_jobs.read_deliveries(spark, wh), mart_jobs.read_load_log(spark, wh))
    assert [tuple(r) for r in got.orderBy("load_no", "pickup_month").collect()] == expected
    assert Counter(e[0] for e in expected) == {1: 2, 3: 1, 4: 1, 6: 1}
    for number, table in enumerate(tables, 1):
        assert rows(mart_jobs.raw_trips_as_of(spark, wh, number)) == table


def test_a_stopped_load_gives_back_what_it_was_replacing(spark, scratch, monkeypatch):
    wh = mart_jobs.Warehouse(f"{scratch}/wh")
    load_zones(spark, wh, [1, 2])
    mart_jobs.load_month(spark, feed(spark, [trip(), trip()]), wh, "yellow", 2021, 1, T1)
    first = rows(read_raw_trips(spark, wh.raw_trips))

    def half(spark, batch, path):
        mart_jobs.replace_partitions(batch.limit(1), path, ["source_month", "service_type"])
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(mart_jobs, "store_trip_batch", half)
        with pytest.raises(InterruptedError):
            mart_jobs.load_month(spark, feed(spark, [trip()] * 3), wh, "yellow", 2021, 1, T2)
    mart_jobs.finish_loads(spark, wh)
    assert rows(read_raw_trips(spark, wh.raw_trips)) == first
    mart_jobs.load_month(spark, feed(spark, [trip()] * 3), wh, "yellow", 2021, 1, T2)
    assert rows(mart_jobs.raw_trips_as_of(spark, wh, 1)) == first
    assert mart_jobs.raw_trips_as_of(spark, wh, 2).count() == mart_jobs.read_gold(spark, wh).fact_trips.count() == 3

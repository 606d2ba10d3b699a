"""Reports whose rows are worked out by hand from a few trips."""

import os
import shutil
from decimal import Decimal

from hackney import runs
from hackney.plans import audit, demand, money, routes, silver, trip_times
from tests.builders import at, bronze, gold, trip, zones


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dropoff_zones(spark):
    # Zones 1 and 3 share a name and a borough.
    g = gold(spark, [trip(DOLocationID=z) for z in (1, 3, 2, 99)])
    assert rows(demand.top_dropoff_zones(g.fact_trips, g.dim_date, g.dim_zone)) == [("Harbor", "Alpha", 2), ("Market", "Beta", 1)]


def test_peak_hours(spark):
    # 3 and 10 January 2021 are Sundays, the 4th is a Monday.
    starts = [at(8), at(8, day=10), at(9), at(7), at(23, day=4)]
    g = gold(spark, [trip(tpep_pickup_datetime=t, tpep_dropoff_datetime=t) for t in starts])
    got = demand.peak_hours_by_weekday(g.fact_trips, n=2)
    found = [(r["day_name"], r["pickup_hour"], r["total_trips"], r["ranking"]) for r in got.collect()]
    assert found == [("Sunday", 8, 2, 1), ("Sunday", 7, 1, 2), ("Monday", 23, 1, 1)]


def test_payment_mix(spark):
    g = gold(spark, [trip(), trip(), trip(payment_type=2.0, total_amount=9.0)])
    assert rows(money.payment_mix_by_month(g.fact_trips, g.dim_date, g.dim_payment_type)) == [
        (2021, 1, "card", 2, Decimal("51.00"), Decimal("66.67")),
        (2021, 1, "cash", 1, Decimal("9.00"), Decimal("33.33")),
    ]


def test_vendors(spark):
    g = gold(spark, [trip(), trip(trip_distance=2.0), trip(VendorID=None, trip_distance=None)])
    assert rows(money.vendor_month_summary(g.fact_trips, g.dim_date, g.dim_vendor)) == [
        (2021, 1, "1", 2, Decimal("51.00"), Decimal("3.50")),
        (2021, 1, "unknown", 1, Decimal("25.50"), None),
    ]


def test_borough_matrix(spark):
    g = gold(spark, [trip(), trip(PULocationID=3), trip(DOLocationID=1)])
    assert rows(routes.borough_route_matrix(g.fact_trips, g.dim_date, g.dim_zone)) == [
        (2021, 1, "Alpha", "Alpha", 1, Decimal("25.50")),
        (2021, 1, "Alpha", "Beta", 2, Decimal("51.00")),
    ]


def test_unknown_zones_in_either_role(spark):
    trips = silver.silver_trips(bronze(spark, [trip(PULocationID=99), trip(PULocationID=99, DOLocationID=98), trip(DOLocationID=None)]))
    assert rows(audit.unknown_zone_trips(trips, zones(spark))) == [("dropoff", 98, 1), ("dropoff", None, 1), ("pickup", 99, 2)]


def test_trips_outside_their_feed_month(spark):
    late = trip(tpep_pickup_datetime=at(8, day=31, month=12, year=2020))
    trips = silver.silver_trips(bronze(spark, [trip(), late, late]))
    got = [(r["source_month"], r["pickup_month"], r["trips"]) for r in audit.off_month_trips(trips).collect()]
    assert got == [("2021-01", "2020-12", 2)]


def test_zone_pair_percentiles_of_one_year(spark):
    timed = [trip(tpep_dropoff_datetime=at(8, m)) for m in (10, 10, 20, 40)]
    # The generic time decides: this trip is of 2020 though its feed time is of 2021.
    other = trip(pickup_datetime=at(8, year=2020), dropoff_datetime=at(9, year=2020))
    raw = silver.raw_trips_around_year(bronze(spark, [*timed, other]), 2021)
    got = rows(trip_times.zone_pair_duration_percentiles(silver.silver_trips(raw)))
    assert got == [(1, 2, 4, Decimal("15.00"), Decimal("34.00"))]


def test_every_raw_field_is_profiled(spark):
    raw = bronze(spark, [trip(tolls_amount=-1.0, tpep_pickup_datetime=None), trip()])
    got = {r["field"]: (r["null_rows"], r["zero_rows"], r["negative_rows"]) for r in audit.feed_quality_profile(raw).collect()}
    assert len(got) == len(raw.columns) - 3
    assert got["tolls_amount"] == (0, 1, 1)
    assert got["tpep_pickup_datetime"] == (1, 0, 0)
    assert got["vendorid"] == (0, 0, 0)


def test_zone_queries_need_the_lookup_only(spark, sf001, scratch):
    source = os.path.join(sf001, "taxi_zones.parquet")
    copy = shutil.copytree if os.path.isdir(source) else shutil.copy
    copy(source, os.path.join(scratch, "taxi_zones.parquet"))
    for query in (runs.build_silver_zones, runs.build_dim_zone, runs.layout_zone_buckets):
        assert query(spark, scratch).count() == 265

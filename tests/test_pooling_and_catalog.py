"""Shared rides, corrected deliveries and published names on made-up trips."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from hackney.jobs.catalog import publish_catalog
from hackney.jobs.ingest import load_trip_slices, load_zone_lookup
from hackney.jobs.mart import Warehouse, build_gold_mart, publish_silver_views
from hackney.operators.conform import conform_feed
from hackney.plans.pooling import ride_pooling_potential
from hackney.plans.reissue import reissue_changes
from tests.builders import LOAD_TS, ZONE_ROWS, at, feed, gold, trip


def most_pairs(times, wait):
    """The best of all ways to pair trips."""
    if len(times) < 2:
        return 0
    first, *rest = times
    ways = [most_pairs(rest, wait)]
    for i, other in enumerate(rest):
        if abs((other - first).total_seconds()) <= wait:
            ways.append(1 + most_pairs(rest[:i] + rest[i + 1 :], wait))
    return max(ways)


@pytest.mark.parametrize("wait", [0, 300])
def test_pooling_finds_the_most_pairs(spark, wait):
    rng = random.Random(4)
    rows, routes = [], defaultdict(list)
    for i in range(60):
        # Around midnight, in steps of 100 seconds, so that waits are met exactly.
        start = at(23, 50) + timedelta(seconds=100 * rng.randrange(20))
        pu, do = rng.choice([1, 2, 3]), rng.choice([1, 2, 99])
        ride = trip(
            tpep_pickup_datetime=start,
            tpep_dropoff_datetime=start + timedelta(minutes=9),
            PULocationID=pu,
            DOLocationID=do,
            fare_amount=float(i),
        )
        # The second copy of a trip shares no cab with the first.
        rows += [ride] * (1 + (i % 10 == 0))
        if do != 99:
            routes[pu, do].append(start)
    mart = gold(spark, rows)
    got = {
        (r["pu_location_id"], r["do_location_id"]): (r["trips"], r["shared_pairs"], r["saved_pct"])
        for r in ride_pooling_potential(mart.fact_trips, mart.dim_zone, wait).collect()
    }
    assert got.keys() == routes.keys()
    for route, times in routes.items():
        pairs = most_pairs(times, wait)
        assert got[route][:2] == (len(times), pairs)
        assert abs(got[route][2] - Decimal(100 * pairs) / len(times)) <= Decimal("0.005")


def green(spark, rows):
    return conform_feed(feed(spark, rows), "green", LOAD_TS)


def test_reissue_changes(spark):
    kept, gone = trip(PULocationID=1), trip(PULocationID=2)
    repeated, dearer, fresh = trip(PULocationID=3), trip(PULocationID=4), trip(PULocationID=None, total_amount=None)
    other_month = trip(feed_month="2021-02")
    old = green(spark, [kept, gone, repeated, repeated, dearer, other_month])
    new = green(spark, [kept, repeated, dearer | {"total_amount": 30.0}, fresh])
    got = {
        r["pulocationid"]: (r["change"], r["old_rows"], r["new_rows"], float(r["old_total"]), float(r["new_total"]))
        for r in reissue_changes(old, new).collect()
    }
    assert got == {
        2: ("withdrawn", 1, 0, 25.5, 0.0),
        3: ("changed", 2, 1, 51.0, 25.5),
        4: ("changed", 1, 1, 25.5, 30.0),
        None: ("added", 0, 1, 0.0, 0.0),
    }
    assert reissue_changes(old, old).count() == 0


def test_published_names_serve_other_sessions(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    zones = spark.createDataFrame(ZONE_ROWS, "LocationID long, Borough string, Zone string, service_zone string")
    load_zone_lookup(spark, zones, wh.raw_zones)
    rows = [trip(), trip(), trip(PULocationID=3, total_amount=-1.0)]
    load_trip_slices(spark, {"yellow": feed(spark, rows)}, wh.raw_trips, LOAD_TS)
    views = publish_silver_views(spark, wh)
    build_gold_mart(spark, views["silver_trips"], views["silver_zones"], wh)

    first = sorted(publish_catalog(spark, wh).collect())
    assert sorted(publish_catalog(spark, wh).collect()) == first
    counts = {f"{r['layer']}.{r['relation_name']}": (r["kind"], r["row_count"]) for r in first}
    assert len(counts) == 11
    assert counts["bronze.taxi_trips"] == ("table", 3)
    assert counts["silver.silver_trips_enriched"] == ("view", 2)
    assert counts["gold.fact_trips"] == ("table", 2)
    assert counts["gold.dim_zone"] == ("table", 4)

    # Views follow the raw table.
    load_trip_slices(spark, {"yellow": feed(spark, [trip()] * 5)}, wh.raw_trips, LOAD_TS)
    assert spark.newSession().table("silver.silver_trips").count() == 5

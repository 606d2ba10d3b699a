"""Waiting cabs and fastest ways against plain searches, on made-up trips."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest

from hackney import runs
from hackney.plans.connections import fastest_zone_connections
from hackney.plans.waits import cab_waits_between_fares
from tests.builders import at

TRIPS = "service_type string, pu_location_id int, do_location_id int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, trip_duration_min double"


def made_up_trips(number, zones, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(number):
        start = at(0) + timedelta(seconds=60 * rng.randrange(2880))
        minutes = rng.randrange(0, 40)
        ends = [rng.choice([*range(1, zones + 1), None]) for _ in range(2)]
        rows.append((rng.choice(["green", "yellow"]), *ends, start, start + timedelta(minutes=minutes), float(minutes)))
    return rows


def waits(trips, longest):
    """Each fare in the order of time looks for the cab that has waited longest."""
    trips = [t for t in trips if t[4] > t[3]]
    cabs = sorted((t[4], i) for i, t in enumerate(trips) if t[2] is not None)
    found, gone = defaultdict(lambda: [0, 0, 0.0]), set()
    for since, i in cabs:
        found[trips[i][0], trips[i][2], since.hour][0] += 1
    for service, zone, _, start, _, _ in sorted(trips, key=lambda t: t[3]):
        for since, i in cabs:
            if i not in gone and trips[i][0] == service and trips[i][2] == zone and timedelta(0) <= start - since <= timedelta(minutes=longest):
                gone.add(i)
                hour = found[service, zone, since.hour]
                hour[1] += 1
                hour[2] += (start - since).total_seconds() / 60
                break
    return {key: (cabs, taken, pytest.approx(total / taken) if taken else None) for key, (cabs, taken, total) in found.items()}


@pytest.mark.parametrize("longest", [5, 30])
def test_waits_equal_a_search_of_all_cabs(spark, longest):
    trips = made_up_trips(900, 3, 1)
    got = cab_waits_between_fares(spark.createDataFrame(trips, TRIPS), longest).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == waits(trips, longest)


def test_connections_equal_all_shortest_paths(spark):
    trips = made_up_trips(1500, 12, 2)
    zones = spark.createDataFrame([(i, None if i == 12 else "B", f"Z{i}") for i in range(1, 13)], "location_id int, borough string, zone string")
    durations = defaultdict(list)
    for _, a, b, start, end, minutes in trips:
        if a and b and a != b and 12 not in (a, b) and end > start:
            durations[a, b].append(minutes)
    direct = {pair: median(times) for pair, times in durations.items() if len(times) >= 9}
    best = dict(direct)
    for via in range(1, 12):
        for a in range(1, 12):
            for b in range(1, 12):
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), 1e9), best[a, via] + best[via, b])
    got = fastest_zone_connections(spark.createDataFrame(trips, TRIPS), zones, min_trips=9).collect()
    assert {(r[0], r[1]): r["fastest_min"] for r in got} == pytest.approx(best)
    for r in got:
        assert r["direct_min"] == direct.get((r[0], r[1]))
        assert r["route"][0] == r[0] and r["route"][-1] == r[1] and len(set(r["route"])) == len(r["route"])
        assert sum(direct[pair] for pair in zip(r["route"], r["route"][1:])) == pytest.approx(r["fastest_min"])
    assert any(len(r["route"]) > 2 for r in got)


def test_no_trips(spark):
    none = spark.createDataFrame([], TRIPS)
    zones = spark.createDataFrame([], "location_id int, borough string, zone string")
    assert cab_waits_between_fares(none).count() == fastest_zone_connections(none, zones).count() == 0


def test_a_longer_wait_takes_no_fewer_cabs(spark, sf001):
    taken = []
    for longest in (10, 30):
        rows = runs.cab_waits_between_fares(spark, sf001, longest).groupBy("service_type", "location_id").sum("taken").collect()
        taken.append({(r[0], r[1]): r[2] for r in rows})
    assert taken[0].keys() == taken[1].keys() and all(taken[1][k] >= n for k, n in taken[0].items())

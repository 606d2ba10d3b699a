"""Trading groups on made-up trips: planted groups, islands and quality against a search."""

import random
from itertools import combinations

from hackney.plans.districts import zone_trading_groups

TRIPS = "pu_location_id int, do_location_id int"


def grouped(spark, trips):
    got = [tuple(r) for r in zone_trading_groups(spark.createDataFrame(trips, TRIPS)).collect()]
    assert len(got) == len(dict(got)) and all(min(z for z, h in got if h == g) == g for _, g in got)
    return dict(got)


def quality(trips, groups):
    trips = [t for t in trips if None not in t and t[0] != t[1]]
    inside = sum(groups[a] == groups[b] for a, b in trips) / len(trips)
    ends = [groups[z] for t in trips for z in t]
    return inside - sum((ends.count(g) / len(ends)) ** 2 for g in set(ends))


def test_planted_groups_and_islands(spark):
    rng = random.Random(1)
    trips = [(a, b) for base in (10, 20, 30) for a, b in combinations(range(base, base + 6), 2) for _ in range(rng.randrange(3, 6))]
    trips += [(10, 20), (21, 31), (15, 35), (None, 10), (11, None), (5, 5), (5, 5), (90, 91)]
    groups = grouped(spark, trips)
    assert groups == {z: z // 10 * 10 for z in (*range(10, 16), *range(20, 26), *range(30, 36))} | {5: 5, 90: 90, 91: 90}


def test_quality_is_near_the_best_of_all_groupings(spark):
    rng = random.Random(2)
    trips = [(a, b) for a in range(8) for b in range(8) for _ in range(rng.choice([0, 0, 1, 5]))]

    def all_groupings(zones):
        if not zones:
            yield {}
            return
        for rest in all_groupings(zones[1:]):
            for g in {*rest.values(), zones[0]}:
                yield {**rest, zones[0]: g}

    best = max(quality(trips, g) for g in all_groupings(list(range(8))))
    assert quality(trips, grouped(spark, trips)) >= best - 0.02


def test_without_trips_between_zones(spark):
    assert grouped(spark, [(3, 3), (4, 4), (None, 5)]) == {3: 3, 4: 4}
    assert grouped(spark, []) == {}

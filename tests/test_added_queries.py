"""Route fare outliers against a brute-force computation on built rows."""

import numpy as np

from hackney.plans import silver
from hackney.plans.money import route_fare_outliers
from tests.builders import bronze, trip


def test_route_fare_outliers_match_brute_force(spark):
    rows = []
    # Made-up route 1 -> 2: thirty ordinary fares per mile, one extreme.
    for i in range(30):
        rows.append(trip(PULocationID=1, DOLocationID=2, trip_distance=2.0, fare_amount=4.0 + 0.05 * i))
    rows.append(trip(PULocationID=1, DOLocationID=2, trip_distance=2.0, fare_amount=100.0))
    # Made-up route 1 -> 3: too few trips for a usual range.
    rows += [trip(PULocationID=1, DOLocationID=3, trip_distance=1.0, fare_amount=f) for f in (3.0, 3.5, 90.0)]
    # Unpriced trips are left out.
    rows.append(trip(PULocationID=1, DOLocationID=2, trip_distance=0.0, fare_amount=500.0))
    trips = silver.silver_trips(bronze(spark, rows))
    got = [(r["pu_location_id"], r["do_location_id"], float(r["fare_amount"])) for r in route_fare_outliers(trips).collect()]

    expected = []
    routes = {}
    for r in rows:
        if r["trip_distance"] > 0:
            routes.setdefault((r["PULocationID"], r["DOLocationID"]), []).append(r["fare_amount"] / r["trip_distance"])
    for (pu, do), values in routes.items():
        if len(values) < 20:
            continue
        q1, q3 = np.percentile(values, [25, 75])
        lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        expected += [(pu, do, v * 2.0) for v in values if v < lo or v > hi]
    assert got == expected == [(1, 2, 100.0)]

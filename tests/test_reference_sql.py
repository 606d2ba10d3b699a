"""Every query with reference SQL gives the same rows in Spark and DuckDB.

Runs over the scale-0.01 delivery and over the small delivery with extra
NULLs, repeated rows and repeated keys.  Queries whose order is part of
their result are compared in order.
"""

import os

import pytest

from hackney import runs
from hackney.plans.reference_sql import available, reference_sql
from tests.compare import duck, rows_match

# Queries whose output order is specified (the rest are compared as bags).
ORDERED = {
    "trips_by_month",
    "trips_by_year_month",
    "trips_by_service_month",
    "top_pickup_zones",
    "top_dropoff_zones",
    "top_boroughs_by_month",
    "peak_hours_by_weekday",
    "duration_by_month",
    "distance_by_month",
    "revenue_by_month",
    "revenue_by_service_month",
    "tip_pct_by_month",
    "tip_pct_by_borough_month",
    "top_zones_by_revenue",
    "top_zones_by_tip_pct",
    "top_zones_by_p90_duration",
    "top_borough_routes",
    "cash_vs_card",
    "speed_by_borough_band",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def delivery(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, delivery, name):
    folder, con = delivery
    spark_rows = getattr(runs, name)(spark, folder).collect()
    duck_rows = con.execute(reference_sql(name)).fetchall()
    ok, why = rows_match(spark_rows, duck_rows, ordered=name in ORDERED)
    assert ok, f"{name}: {why}"

"""Hand-worked edge cases of cleaning, keys, labels and report semantics."""

import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from hackney.functions import expressions as X
from hackney.operators.aggregates import exact_percentiles, fill_with_upper_median
from hackney.operators.ranking import rank_all, top_n_per_group
from hackney.plans import audit, demand, money, silver, trip_times
from tests.builders import at, bronze, gold, trip, zones


def test_base_trip_measures_and_key(spark):
    g = gold(spark, [trip()])
    f = g.fact_trips.first()
    assert f["trip_duration_min"] == 30.0
    assert f["pickup_date_key"] == 20210103
    text = "yellow|2021-01|2021-01-03 08:00:00|2021-01-03 08:30:00|1|2|1|1|1|5|20|4|25.5"
    assert f["trip_fact_key"] == hashlib.md5(text.encode()).hexdigest()
    assert g.dim_payment_type.first()["payment_type"] == "card"
    d = g.dim_date.first()
    assert (d["day_of_week"], d["year"], d["month"], d["day"]) == (0, 2021, 1, 3)
    speed = trip_times.speed_by_borough_band(g.fact_trips, g.dim_zone).first()
    assert (speed["borough"], speed["time_band"], speed["avg_mph"]) == ("Alpha", "manana", Decimal("10.00"))
    assert money.tip_pct_by_month(g.fact_trips, g.dim_date).first()["avg_tip_pct"] == Decimal("20.00")
    wk = demand.weekday_ranking(g.fact_trips).first()
    assert (wk["day_of_week_num"], wk["day_name"]) == (0, "Sunday")


def test_green_trip_and_service_keys(spark):
    green = trip(tpep_pickup_datetime=None, tpep_dropoff_datetime=None, lpep_pickup_datetime=at(9), lpep_dropoff_datetime=at(9, 10))
    g = gold(spark, [trip()], [green])
    keys = {r["service_type"]: r["service_type_key"] for r in g.dim_service_type.collect()}
    assert keys == {"green": 1, "yellow": 2}
    assert sorted(r["service_type_key"] for r in g.fact_trips.collect()) == [1, 2]


def test_generic_time_wins(spark):
    t = bronze(spark, [trip(pickup_datetime=at(8, 10))])
    assert silver.silver_trips(t).first()["trip_duration_min"] == 20.0


def test_validity_rules_and_reasons(spark):
    rows = [
        trip(tpep_pickup_datetime=None),
        trip(tpep_dropoff_datetime=None),
        trip(tpep_dropoff_datetime=at(7, 59)),
        trip(trip_distance=-1.0),
        trip(total_amount=-1.0),
        trip(tpep_dropoff_datetime=at(8)),
        trip(tpep_dropoff_datetime=at(8, 0, 30)),
        trip(trip_distance=None),
        trip(total_amount=None),
        trip(fare_amount=-5.0),
    ]
    b = bronze(spark, rows)
    kept = silver.silver_trips(b).select("trip_duration_min").collect()
    assert sorted(r[0] for r in kept) == [0.0, 0.5, 30.0, 30.0, 30.0]
    reasons = sorted(tuple(r["reasons"]) for r in silver.rejected_trips(b).collect())
    assert reasons == [
        ("dropoff_before_pickup",),
        ("missing_dropoff",),
        ("missing_pickup",),
        ("negative_distance",),
        ("negative_total",),
    ]


def test_zero_duration_in_means_not_in_speed(spark):
    g = gold(spark, [trip(), trip(tpep_dropoff_datetime=at(8))])
    assert trip_times.duration_by_month(g.fact_trips, g.dim_date).first()["avg_trip_duration_min"] == Decimal("15.00")
    assert trip_times.speed_by_borough_band(g.fact_trips, g.dim_zone).first()["avg_mph"] == Decimal("10.00")


def test_tip_means_of_ratios(spark):
    g = gold(spark, [trip(fare_amount=-5.0)])
    assert money.tip_pct_by_month(g.fact_trips, g.dim_date).first()["avg_tip_pct"] == Decimal("-80.00")
    g = gold(spark, [trip(), trip(fare_amount=10.0, tip_amount=5.0)])
    assert money.tip_pct_by_month(g.fact_trips, g.dim_date).first()["avg_tip_pct"] == Decimal("35.00")
    g = gold(spark, [trip(), trip(fare_amount=0.0)])
    card = money.cash_vs_card(g.fact_trips, g.dim_payment_type).first()
    assert (card["total_trips"], card["avg_tip_pct"]) == (2, Decimal("20.00"))


def test_unknown_zone_counts_but_has_no_name(spark):
    g = gold(spark, [trip(), trip(PULocationID=99)])
    assert demand.trips_by_month(g.fact_trips, g.dim_date).first()["total_trips"] == 2
    top = demand.top_pickup_zones(g.fact_trips, g.dim_date, g.dim_zone).collect()
    assert [(r["pickup_zone"], r["total_trips"]) for r in top] == [("Harbor", 1)]
    report = {
        (r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in audit.gold_quality_report(g).collect()
    }
    assert report[("fact_trips", "pu_location_key", "relationships")] == 0
    assert len(report) == 16


def test_zone_names_merge_and_null_borough(spark):
    g = gold(spark, [trip(), trip(PULocationID=3), trip(PULocationID=4)])
    top = demand.top_pickup_zones(g.fact_trips, g.dim_date, g.dim_zone).collect()
    assert [(r["pickup_zone"], r["borough"], r["total_trips"]) for r in top] == [("Harbor", "Alpha", 2), (None, None, 1)]
    boroughs = demand.top_boroughs_by_month(g.fact_trips, g.dim_date, g.dim_zone).collect()
    assert [(r["borough"], r["ranking"]) for r in boroughs] == [("Alpha", 1), (None, 2)]


def test_payment_labels(spark):
    rows = spark.createDataFrame(
        [(None,), (Decimal("0"),), (Decimal("1.0"),), (Decimal("5"),), (Decimal("7"),)], "code decimal(18,4)"
    )
    labels = [r[0] for r in rows.select(X.payment_label("code")).collect()]
    assert labels == ["unknown", "other", "card", "unknown", "other"]
    text = spark.createDataFrame([(" Credit Card ",), ("cash",), ("voided trip",), ("2.0",), ("0",)], "code string")
    got = [r[0] for r in text.select(X.payment_label("code", numeric=False)).collect()]
    assert got == ["card", "cash", "voided_trip", "cash", "other"]


def test_missing_vendor(spark):
    g = gold(spark, [trip(VendorID=None)])
    assert g.dim_vendor.first()["vendor_id"] == "unknown"
    text = "yellow|2021-01|2021-01-03 08:00:00|2021-01-03 08:30:00|1|2||1|1|5|20|4|25.5"
    assert g.fact_trips.first()["trip_fact_key"] == hashlib.md5(text.encode()).hexdigest()


def test_other_year_only_in_all_year_reports(spark):
    old = trip(tpep_pickup_datetime=at(8, day=31, month=12, year=2020), tpep_dropoff_datetime=at(9, day=31, month=12, year=2020))
    g = gold(spark, [trip(), old])
    assert demand.trips_by_month(g.fact_trips, g.dim_date).collect()[0]["total_trips"] == 1
    assert [tuple(r) for r in demand.trips_by_year_month(g.fact_trips, g.dim_date).collect()] == [(2020, 12, 1), (2021, 1, 1)]
    assert money.cash_vs_card(g.fact_trips, g.dim_payment_type).first()["total_trips"] == 2


def test_copies_share_a_key(spark):
    g = gold(spark, [trip(), trip(tolls_amount=3.0)])
    dups = audit.fact_duplicate_keys(g.fact_trips).collect()
    assert [r["rows"] for r in dups] == [2]
    report = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in audit.gold_quality_report(g).collect()}
    assert report[("fact_trips", "trip_fact_key", "unique")] == 1


def test_null_revenue_leads(spark):
    g = gold(spark, [trip(), trip(PULocationID=2, total_amount=None)])
    top = money.top_zones_by_revenue(g.fact_trips, g.dim_date, g.dim_zone).collect()
    assert [(r["pickup_zone"], r["total_revenue"]) for r in top] == [("Market", None), ("Harbor", Decimal("25.50"))]


def test_time_bands(spark):
    df = spark.createDataFrame([(at(h),) for h in (5, 6, 11, 12, 17, 18)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(X.time_band("ts")).collect()] == ["madrugada", "manana", "manana", "tarde", "tarde", "noche"]


def test_exact_percentiles(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 10)], "g int, v double")
    r = exact_percentiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).first()
    assert (r["p50"], r["p90"]) == (Decimal("3.00"), Decimal("7.60"))


def test_upper_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    assert sorted(r[0] for r in fill_with_upper_median(df, ["x"]).collect()) == [1.0, 2.0, 3.0, 3.0, 3.0, 4.0]
    odd = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")
    assert sorted(r[0] for r in fill_with_upper_median(odd, ["x"]).collect()) == [1, 2, 2, 3]
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r[0] for r in fill_with_upper_median(empty, ["x"]).collect()] == [None, None]


def test_rank_and_row_number(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3)], "k string, n int")
    ranks = sorted(r["ranking"] for r in rank_all(df, [F.col("n").desc()]).collect())
    assert ranks == [1, 1, 3]
    numbered = top_n_per_group(df.withColumn("g", F.lit(1)), ["g"], [F.col("n").desc(), F.col("k")], 3)
    assert [(r["k"], r["ranking"]) for r in numbered.orderBy("ranking").collect()] == [("a", 1), ("b", 2), ("c", 3)]


def test_zone_lookup_tokens(spark):
    raw = spark.createDataFrame(
        [(1, "N/A", " Harbor ", None), (2, "Unknown", "NA", "")], "LocationID long, Borough string, Zone string, service_zone string"
    )
    rows = {r["location_id"]: tuple(r)[1:] for r in zones(spark, [tuple(x) for x in raw.collect()]).collect()}
    assert rows == {1: (None, " Harbor ", None), 2: ("Unknown", None, None)}

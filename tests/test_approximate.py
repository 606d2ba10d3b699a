"""Sketch-based queries against exact answers, within their stated errors."""

from pyspark.sql import functions as F

from hackney import runs


def test_approx_percentiles_within_rank_error(spark, sf001):
    got = {r["borough"]: r for r in runs.approx_duration_percentiles_by_borough(spark, sf001).collect()}
    m = runs.stored(spark, sf001)
    g = m.gold
    trips = (
        g.fact_trips.where(
            (F.col("pickup_at") >= F.lit("2021-01-01 00:00:00").cast("timestamp_ntz"))
            & (F.col("pickup_at") < F.lit("2022-01-01 00:00:00").cast("timestamp_ntz"))
            & F.col("trip_duration_min").isNotNull()
        )
        .join(g.dim_zone.select(F.col("zone_key").alias("pu_location_key"), "borough"), "pu_location_key")
        .select("borough", "trip_duration_min")
    )
    values = {}
    for r in trips.collect():
        values.setdefault(r["borough"], []).append(r["trip_duration_min"])
    assert set(got) == set(values)
    for borough, xs in values.items():
        n = len(xs)
        for p, column in ((0.5, "p50_duration_min"), (0.9, "p90_duration_min")):
            v = got[borough][column]
            assert sum(x <= v for x in xs) >= (p - 0.01) * n
            assert sum(x >= v for x in xs) >= (1 - p - 0.01) * n


def test_approx_distinct_routes_within_five_percent(spark, sf001):
    got = {(r["year"], r["month"]): r for r in runs.approx_distinct_routes_by_month(spark, sf001).collect()}
    trips = runs.stored(spark, sf001).silver_trips
    exact = (
        trips.groupBy(F.year("pickup_at").alias("year"), F.month("pickup_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct(
                F.coalesce(F.col("pu_location_id").cast("string"), F.lit("none")),
                F.coalesce(F.col("do_location_id").cast("string"), F.lit("none")),
            ).alias("routes"),
        )
        .collect()
    )
    assert set(got) == {(r["year"], r["month"]) for r in exact}
    for r in exact:
        g = got[(r["year"], r["month"])]
        assert g["trips"] == r["trips"]
        assert abs(g["routes"] - r["routes"]) <= 0.05 * r["routes"]

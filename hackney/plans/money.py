"""Revenue, tipping and payment questions.

Sums are exact decimal sums rounded once; tip percentages are means of
per-trip ratios, with zero or missing fares skipped from the mean but still
counted as trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.functions.expressions import round_decimal_2dp
from hackney.functions.measures import exact_mean_2dp, exact_sum_2dp, tip_pct_2dp, trip_count
from hackney.operators.joins import bounded_broadcast, broadcast_if_small
from hackney.operators.ranking import top_k
from hackney.plans.common import fact_in_year, nulls_first, nulls_last, with_pickup_zone, with_service_name
from hackney.session import shared_dir


def revenue_by_month(fact: DataFrame, dim_date: DataFrame, year: int = 2021) -> DataFrame:
    return (
        fact_in_year(fact, dim_date, year)
        .groupBy("year", "month")
        .agg(exact_sum_2dp("total_amount").alias("total_revenue"))
        .orderBy("month")
    )


def revenue_by_service_month(
    fact: DataFrame, dim_date: DataFrame, dim_service_type: DataFrame, year: int = 2021
) -> DataFrame:
    return (
        with_service_name(fact_in_year(fact, dim_date, year), dim_service_type)
        .groupBy("year", "month", "service_type")
        .agg(exact_sum_2dp("total_amount").alias("total_revenue"))
        .orderBy("month", "service_type")
    )


def tip_pct_by_month(fact: DataFrame, dim_date: DataFrame, year: int = 2021) -> DataFrame:
    return (
        fact_in_year(fact, dim_date, year)
        .groupBy("year", "month")
        .agg(tip_pct_2dp().alias("avg_tip_pct"))
        .orderBy("month")
    )


def tip_pct_by_borough_month(
    fact: DataFrame, dim_date: DataFrame, dim_zone: DataFrame, year: int = 2021
) -> DataFrame:
    return (
        with_pickup_zone(fact_in_year(fact, dim_date, year), dim_zone)
        .groupBy("year", "month", "borough")
        .agg(tip_pct_2dp().alias("avg_tip_pct"))
        .orderBy("month", nulls_first("avg_tip_pct", descending=True), nulls_last("borough"))
    )


def top_zones_by_revenue(
    fact: DataFrame, dim_date: DataFrame, dim_zone: DataFrame, year: int = 2021, k: int = 10
) -> DataFrame:
    sums = (
        with_pickup_zone(fact_in_year(fact, dim_date, year), dim_zone)
        .groupBy("pickup_zone", "borough")
        .agg(exact_sum_2dp("total_amount").alias("total_revenue"))
    )
    return top_k(
        sums,
        [nulls_first("total_revenue", descending=True), nulls_last("pickup_zone"), nulls_last("borough")],
        k,
    )


def top_zones_by_tip_pct(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_zone: DataFrame,
    year: int = 2021,
    k: int = 10,
    min_trips: int = 1000,
) -> DataFrame:
    zones = (
        with_pickup_zone(fact_in_year(fact, dim_date, year), dim_zone)
        .groupBy("pickup_zone", "borough")
        .agg(trip_count().alias("total_trips"), tip_pct_2dp().alias("avg_tip_pct"))
        .where(F.col("total_trips") >= min_trips)
    )
    return top_k(
        zones,
        [nulls_first("avg_tip_pct", descending=True), nulls_last("pickup_zone"), nulls_last("borough")],
        k,
    )


# Payment labels compared by the cash-against-card report.
CASH_AND_CARD = ("cash", "card")


def cash_vs_card(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Trips, revenue and tip percentage of cash and card payments, all years."""
    labels = bounded_broadcast(
        dim_payment_type.where(F.col("payment_type").isin(*CASH_AND_CARD)).select(
            "payment_type_key", "payment_type"
        )
    )
    return (
        fact.join(labels, "payment_type_key")
        .groupBy("payment_type")
        .agg(
            trip_count().alias("total_trips"),
            exact_sum_2dp("total_amount").alias("total_revenue"),
            tip_pct_2dp().alias("avg_tip_pct"),
        )
        .orderBy(F.col("total_trips").desc(), "payment_type")
    )


def payment_mix_by_month(
    fact: DataFrame, dim_date: DataFrame, dim_payment_type: DataFrame, year: int = 2021
) -> DataFrame:
    """Trips, revenue and share of trips by payment label per month."""
    labels = bounded_broadcast(dim_payment_type.select("payment_type_key", "payment_type"))
    per_label = (
        fact_in_year(fact, dim_date, year)
        .join(labels, "payment_type_key")
        .groupBy("year", "month", "payment_type")
        .agg(trip_count().alias("total_trips"), exact_sum_2dp("total_amount").alias("total_revenue"))
    )
    month_trips = F.sum("total_trips").over(Window.partitionBy("year", "month"))
    share = F.try_divide(F.col("total_trips").cast("decimal(38,18)") * 100, month_trips)
    return per_label.withColumn("trip_share_pct", round_decimal_2dp(share)).orderBy(
        "month", F.col("total_trips").desc(), "payment_type"
    )


def vendor_month_summary(
    fact: DataFrame, dim_date: DataFrame, dim_vendor: DataFrame, year: int = 2021
) -> DataFrame:
    """Trips, revenue and mean distance per vendor and month."""
    vendors = broadcast_if_small(dim_vendor.select("vendor_key", "vendor_id"))
    return (
        fact_in_year(fact, dim_date, year)
        .join(vendors, "vendor_key")
        .groupBy("year", "month", "vendor_id")
        .agg(
            trip_count().alias("total_trips"),
            exact_sum_2dp("total_amount").alias("total_revenue"),
            exact_mean_2dp("trip_distance").alias("avg_trip_distance"),
        )
        .orderBy("month", "vendor_id")
    )


def route_fare_outliers(trips: DataFrame, spread: float = 3.0, min_trips: int = 20) -> DataFrame:
    """Trips whose fare per mile lies far outside their zone pair's usual range.

    Per (pickup id, dropoff id) route with at least ``min_trips`` priced
    trips (positive distance, known fare), the quartiles of fare per mile
    come from a mergeable quantile sketch; a trip is an outlier below
    q1 - spread * IQR or above q3 + spread * IQR.  The route table has at
    most one row per zone pair and is broadcast after a size check, so the
    trips are never shuffled by route, however busy a route is.
    """
    priced = trips.where(
        (F.col("trip_distance") > 0)
        & F.col("fare_amount").isNotNull()
        & F.col("pu_location_id").isNotNull()
        & F.col("do_location_id").isNotNull()
    ).withColumn("fare_per_mile", F.col("fare_amount").cast("double") / F.col("trip_distance").cast("double"))
    routes = (
        priced.groupBy("pu_location_id", "do_location_id")
        .agg(
            trip_count().alias("route_trips"),
            F.percentile_approx("fare_per_mile", [0.25, 0.5, 0.75], 10_000).alias("q"),
        )
        .where(F.col("route_trips") >= min_trips)
        .select(
            "pu_location_id",
            "do_location_id",
            "route_trips",
            F.col("q")[1].alias("route_median"),
            (F.col("q")[0] - F.lit(spread) * (F.col("q")[2] - F.col("q")[0])).alias("route_low"),
            (F.col("q")[2] + F.lit(spread) * (F.col("q")[2] - F.col("q")[0])).alias("route_high"),
        )
    )
    # Materialized once, so the size check and the join both read the small
    # route table instead of aggregating the trips twice.
    shared_dir(trips.sparkSession)
    joined = priced.join(broadcast_if_small(routes.checkpoint()), ["pu_location_id", "do_location_id"])
    return joined.where(
        (F.col("fare_per_mile") < F.col("route_low")) | (F.col("fare_per_mile") > F.col("route_high"))
    ).select(
        "pu_location_id",
        "do_location_id",
        "service_type",
        "source_month",
        "pickup_at",
        "trip_distance",
        "fare_amount",
        "fare_per_mile",
        "route_trips",
        "route_median",
        "route_low",
        "route_high",
    )

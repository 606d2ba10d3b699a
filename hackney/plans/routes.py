"""Route questions: flows between boroughs and between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.operators.filters import picked_up_in
from hackney.functions.measures import exact_sum_2dp, trip_count
from hackney.operators.ranking import top_k
from hackney.plans.common import fact_with_days, nulls_last, with_both_boroughs


def top_borough_routes(fact: DataFrame, dim_zone: DataFrame, year: int = 2021, k: int = 10) -> DataFrame:
    """The k busiest directed borough pairs, same-borough pairs included."""
    counts = (
        with_both_boroughs(picked_up_in(fact, year), dim_zone)
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(trip_count().alias("total_trips"))
    )
    return top_k(
        counts,
        [F.col("total_trips").desc(), nulls_last("pickup_borough"), nulls_last("dropoff_borough")],
        k,
    )


def borough_route_matrix(fact: DataFrame, dim_date: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Trips and revenue per month and directed borough pair, all years."""
    return (
        fact_with_days(with_both_boroughs(fact, dim_zone), dim_date)
        .groupBy("year", "month", "pickup_borough", "dropoff_borough")
        .agg(trip_count().alias("total_trips"), exact_sum_2dp("total_amount").alias("total_revenue"))
        .orderBy("year", "month", nulls_last("pickup_borough"), nulls_last("dropoff_borough"))
    )


def distinct_route_key() -> F.Column:
    """A (pickup id, dropoff id) value in which a NULL id is a value of its own."""
    pu, do = F.col("pu_location_id"), F.col("do_location_id")
    return F.struct(pu.isNull(), F.coalesce(pu, F.lit(0)), do.isNull(), F.coalesce(do, F.lit(0)))


def approx_distinct_routes_by_month(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact trips and estimated distinct zone pairs per pickup month.

    The distinct count is a HyperLogLog++ sketch merged across tasks, so its
    memory is fixed whatever the number of trips or pairs.
    """
    return (
        trips.groupBy(
            F.year("pickup_at").cast("int").alias("year"),
            F.month("pickup_at").cast("int").alias("month"),
        )
        .agg(
            trip_count().alias("trips"),
            F.approx_count_distinct(distinct_route_key(), relative_sd).cast("bigint").alias("routes"),
        )
        .orderBy("year", "month")
    )

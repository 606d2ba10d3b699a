"""Multi-measure summaries for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.measures import exact_mean_2dp, exact_sum_2dp, mean_2dp, tip_pct_2dp, trip_count
from hackney.plans.common import fact_with_days, nulls_last, with_pickup_zone


def borough_month_scorecard(fact: DataFrame, dim_date: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Demand, revenue, tipping, duration and distance per borough and month."""
    return (
        fact_with_days(with_pickup_zone(fact, dim_zone), dim_date)
        .groupBy("year", "month", "borough")
        .agg(
            trip_count().alias("total_trips"),
            exact_sum_2dp("total_amount").alias("total_revenue"),
            tip_pct_2dp().alias("avg_tip_pct"),
            mean_2dp("trip_duration_min").alias("avg_trip_duration_min"),
            exact_mean_2dp("trip_distance").alias("avg_trip_distance"),
        )
        .orderBy("year", "month", nulls_last("borough"))
    )

"""Aggregate expressions for the report measures.

Money and distance are decimal(18,4), so sums and means are exact and are
rounded only once, at two decimals.  Durations and speeds are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hackney.functions.expressions import col, round_2dp, round_decimal_2dp


def trip_count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def exact_sum(c: Column | str) -> Column:
    """Sum of a decimal column, NULLs skipped, NULL when all are NULL."""
    return F.sum(col(c))


def exact_sum_2dp(c: Column | str) -> Column:
    return round_decimal_2dp(exact_sum(c))


def exact_mean(c: Column | str) -> Column:
    """Mean of a decimal column with 18 fractional digits.

    Eighteen digits keep the quotient exact enough that rounding it to two
    decimals gives the same answer as rounding the true mean.
    """
    c = col(c)
    return F.try_divide(F.sum(c).cast("decimal(38,18)"), F.count(c))


def exact_mean_2dp(c: Column | str) -> Column:
    return round_decimal_2dp(exact_mean(c))


def mean_2dp(c: Column | str) -> Column:
    """Mean of a double column, rounded half away from zero."""
    return round_2dp(F.avg(col(c)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Per-row ratio; NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(col(numerator), col(denominator))


def mean_ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 times the mean of per-row ratios (not a ratio of sums).

    Decimal division keeps twenty fractional digits per ratio; rows with a
    NULL side or a zero divisor are skipped.
    """
    return F.avg(ratio(numerator, denominator)) * F.lit(100)


def mean_ratio_pct_2dp(numerator: Column | str, denominator: Column | str) -> Column:
    return round_decimal_2dp(mean_ratio_pct(numerator, denominator))


def tip_pct_2dp() -> Column:
    """Mean tip as a percentage of fare."""
    return mean_ratio_pct_2dp("tip_amount", "fare_amount")

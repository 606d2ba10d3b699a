"""Grouped aggregates beyond a plain groupBy: percentiles and median fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.expressions import round_2dp


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    fractions: Sequence[float],
    names: Sequence[str],
    rounded: bool = True,
) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group.

    Rows are first counted per group and value, which spreads a hot group
    over all tasks.  The percentiles then come from the counts, so a group
    costs its number of distinct values, not its number of rows.
    """
    p = F.percentile(F.col("__v"), list(fractions), F.col("__n"))
    df = df.groupBy(*group, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    out = df.groupBy(*group).agg(p.alias("__p"))
    cols = [F.col("__p")[i] for i in range(len(fractions))]
    if rounded:
        cols = [round_2dp(c) for c in cols]
    return out.select(*group, *[c.alias(n) for c, n in zip(cols, names)])


def approx_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    fractions: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles from a mergeable quantile sketch per group.

    The rank error is at most 1/accuracy of the group size; memory per group
    is bounded by the sketch, not by the data.
    """
    p = F.percentile_approx(F.col(value), list(fractions), accuracy)
    out = df.groupBy(*group).agg(p.alias("__p"))
    return out.select(*group, *[F.col("__p")[i].alias(n) for i, n in enumerate(names)])


def upper_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: per column, the value at zero-based position floor(n/2) of its
    ascending non-missing values (NaN counts as missing).

    That position is the discrete median taken in descending order, which
    Spark computes exactly from per-value counts.
    """
    types = dict(df.dtypes)
    prepared = df.select(
        *[
            (
                F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))
                if types[c] in ("double", "float")
                else F.col(c)
            ).alias(f"__m_{c}")
            for c in columns
        ]
    )
    aggs = [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `__m_{c}` DESC)").alias(c) for c in columns]
    return prepared.agg(*aggs)


def fill_with_upper_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL and NaN in each column by that column's upper median.

    The medians are one aggregate row of scalars; they come back to the
    Spark driver as literals for a single projection.  A column without any value
    stays NULL.
    """
    medians = upper_medians(df, columns).first()
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in columns:
            v = F.col(c)
            if types[c] in ("double", "float"):
                v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
            fill = F.lit(medians[c]).cast(types[c])
            out.append(F.coalesce(v, fill).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)

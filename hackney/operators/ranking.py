"""Window ranking, top-k and sequence keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str = "ranking",
) -> DataFrame:
    """Number rows 1, 2, ... within each group and keep the first ``n``.

    Ties are cut by the extra sort keys in ``order``.  Spark plans the
    filter as a per-partition group limit before the window shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w).cast("int")).where(
        F.col(rank_column) <= n
    )


def rank_all(df: DataFrame, order: Sequence[Column], rank_column: str = "ranking") -> DataFrame:
    """Rank with ties sharing a rank and leaving gaps (1, 1, 3).

    A window without partitions runs in one task, so this is meant for
    aggregated input such as seven weekdays.
    """
    w = Window.orderBy(*order)
    return df.withColumn(rank_column, F.rank().over(w).cast("int"))


def sequence_key(df: DataFrame, order_column: str, key_column: str) -> DataFrame:
    """Number distinct members 1, 2, ... in ascending order of ``order_column``.

    Meant for a small set of distinct labels: the numbering runs in one task.
    """
    w = Window.orderBy(F.col(order_column).asc())
    return df.select(F.row_number().over(w).cast("bigint").alias(key_column), "*")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as one take-ordered step)."""
    return df.orderBy(*order).limit(k)

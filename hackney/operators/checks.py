"""Data assertions: each finds offending rows and passes when it finds none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.operators.joins import find_orphans


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    return find_orphans(child, fk, parent, pk)


class BatchError(ValueError):
    """A load batch that must not be written."""


def check_batch(df: DataFrame | None, required: Sequence[str] = ()) -> None:
    """Reject a missing or empty batch, or one lacking required columns."""
    if df is None:
        raise BatchError("the batch is undefined")
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise BatchError(f"the batch lacks required columns {missing}")
    if df.isEmpty():
        raise BatchError("the batch is empty")


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fail unless ``key`` is never NULL and never repeated (one pass)."""
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
        F.count_distinct(F.col(key)).alias("distinct"),
    ).first()
    if stats["rows"] == 0:
        raise BatchError("the batch is empty")
    if stats["nulls"]:
        raise BatchError(f"{stats['nulls']} rows have a NULL {key}")
    if stats["distinct"] != stats["rows"]:
        raise BatchError(f"{key} repeats: {stats['rows']} rows, {stats['distinct']} distinct values")

"""Conform differently shaped feed batches to one fixed table layout."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.schemas import BRONZE_TRIPS, FEED_ALIASES, SERVICES


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase every column name; two names folding together fail."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} both normalize to {new!r}")
        seen[new] = orig
    return df.toDF(*names)


def rename_aliases(df: DataFrame, aliases: Mapping[str, str] = FEED_ALIASES) -> DataFrame:
    """Rename alternative spellings to their target names."""
    present = {k: v for k, v in aliases.items() if k in df.columns and v not in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _typed(source: T.DataType, name: str, target: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(source, (T.DoubleType, T.FloatType)) and not isinstance(
        target, (T.DoubleType, T.FloatType)
    ):
        # NaN has no decimal or integer form; it is a missing value.
        c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
    if source == target:
        return c.alias(name)
    return c.cast(target).alias(name)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One projection: present columns cast, missing ones NULL, extras dropped."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_typed(present[field.name], field.name, field.dataType))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def check_service(service_type: str) -> str:
    service = str(service_type).strip().lower()
    if service not in SERVICES:
        raise ValueError(f"service_type must be one of {SERVICES}, got {service_type!r}")
    return service


def add_lineage(
    df: DataFrame,
    service_type: str,
    load_ts: dt.datetime | Column,
    month_column: str = "feed_month",
) -> DataFrame:
    """Stamp the service, the feed month each row arrived in, and the load instant.

    ``load_ts`` is a fixed instant for a batch load, or a column such as
    ``current_timestamp()``, which a streaming query evaluates once per
    micro-batch.
    """
    service = check_service(service_type)
    if month_column not in df.columns:
        raise ValueError(f"feed batch has no {month_column!r} column")
    return df.withColumns(
        {
            "service_type": F.lit(service),
            "source_month": F.col(month_column).cast("string"),
            "ingest_ts": (load_ts if isinstance(load_ts, Column) else F.lit(load_ts)).cast("timestamp"),
        }
    )


def conform_feed(
    df: DataFrame,
    service_type: str,
    load_ts: dt.datetime | Column,
    month_column: str = "feed_month",
) -> DataFrame:
    """A raw monthly feed batch in the 28-column raw trip layout."""
    df = rename_aliases(normalize_column_names(df))
    df = add_lineage(df, service_type, load_ts, month_column.strip().lower())
    return conform_schema(df, BRONZE_TRIPS)


def union_feeds(*batches: DataFrame) -> DataFrame:
    """Stack conformed batches by column name, keeping repeats and NULLs."""
    if not batches:
        raise ValueError("no batches to combine")
    return reduce(lambda a, b: a.unionByName(b), batches)

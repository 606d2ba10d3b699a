"""Loads into the raw layer: trip feed slices and the zone lookup.

The raw trip table is a Parquet folder partitioned by (source_month,
service_type), one partition per delivered slice.  A load validates its
batch first and then replaces exactly the slices present in it with Spark's
dynamic partition overwrite, so reloading a month is idempotent and leaves
every other slice untouched.  No row passes through the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hackney.operators.checks import BatchError, check_batch, check_unique_key
from hackney.operators.conform import check_service, conform_feed, union_feeds
from hackney.schemas import BRONZE_TRIPS, BRONZE_ZONES, LINEAGE_COLUMNS, SLICE_COLUMNS
from hackney.sources.feeds import clean_zone_lookup, utc_now
from hackney.sources.tables import (
    create_table_if_missing,
    read_table,
    replace_partitions,
    replace_table,
)


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """The raw trip table in its 28-column order."""
    return read_table(spark, path, BRONZE_TRIPS)


def prepare_trip_batch(
    feeds: Mapping[str, DataFrame], load_ts: dt.datetime, month_column: str = "feed_month"
) -> DataFrame:
    """Validate each delivered batch and conform it to the raw layout.

    Every batch must name a known service, carry its feed month and hold at
    least one row; otherwise nothing is returned and nothing gets written.
    """
    if not feeds:
        raise BatchError("no feed batches given")
    conformed = []
    for service, df in feeds.items():
        check_service(service)
        check_batch(df, [month_column])
        batch = conform_feed(df, service, load_ts, month_column)
        missing = [c for c in LINEAGE_COLUMNS if c not in batch.columns]
        if missing:
            raise BatchError(f"conformed batch lacks lineage columns {missing}")
        conformed.append(batch)
    return union_feeds(*conformed)


def load_trip_slices(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    raw_path: str,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Load feed batches into the raw trip table, replacing their slices.

    The table is created, typed and partitioned, on first use.  The slices
    replaced are the (source_month, service_type) pairs present in the
    batches, taken from each row's own feed month.
    """
    return store_trip_batch(spark, prepare_trip_batch(feeds, load_ts or utc_now()), raw_path)


def store_trip_batch(spark: SparkSession, batch: DataFrame, raw_path: str) -> DataFrame:
    """Replace the slices present in a prepared batch."""
    create_table_if_missing(spark, raw_path, BRONZE_TRIPS, SLICE_COLUMNS)
    replace_partitions(batch, raw_path, SLICE_COLUMNS)
    return read_raw_trips(spark, raw_path)


def load_zone_lookup(spark: SparkSession, delivered: DataFrame, path: str) -> DataFrame:
    """Refresh the raw zone lookup as a whole.

    The delivered file is cleaned (names normalized, missing-value tokens to
    NULL) and checked before anything is written: an empty file or a NULL or
    repeated zone id fails the load and leaves the previous table in place.
    """
    zones = clean_zone_lookup(delivered)
    check_unique_key(zones, "locationid")
    replace_table(zones, path)
    return read_table(spark, path, BRONZE_ZONES)

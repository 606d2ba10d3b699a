"""Structured Streaming loads of the trip feeds.

Feed files are read as streams in arrival order and conformed exactly as
the batch loads do, with ingest_ts the instant of the micro-batch.  Progress
(source offsets, batch instants and aggregation state) lives in a checkpoint
folder, so a query stopped between or during micro-batches resumes where it
left off: the writers below recognise what an earlier try of the same batch
wrote and replace it, so a replayed batch never repeats its rows.  No watermark is set: late rows, even weeks
behind, are processed like any other.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.jobs.mart import Warehouse, catch_up_gold, mark_behind
from hackney.operators.conform import conform_feed
from hackney.plans import silver
from hackney.schemas import BRONZE_TRIPS, SLICE_COLUMNS
from hackney.sources.feeds import stream_source_path
from hackney.session import shared_dir
from hackney.sources.tables import append_partitions, create_table_if_missing, read_table, replace_partitions

BATCH_COLUMN = "batch_id"


def read_feed_streams(
    spark: SparkSession, feed_paths: Mapping[str, str], max_bytes: int = 4 << 30
) -> DataFrame:
    """All feeds as one conformed stream; each feed's schema is read once.

    A micro-batch takes new files of about ``max_bytes`` per feed, so a backlog
    of many small files needs few batches.
    """
    streams = []
    for service, path in feed_paths.items():
        schema = spark.read.parquet(path).schema
        stream = (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(stream_source_path(spark, path))
        )
        streams.append(conform_feed(stream, service, F.current_timestamp()))
    return reduce(DataFrame.unionByName, streams)


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer


def stream_feeds_to_raw(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    raw_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_bytes: int = 4 << 30,
):
    """Append feed rows to the raw trip table, partitioned by slice.

    The table is the one that batch loads write, so slices can be reloaded
    before, between and after streams.  Returns the started query; with
    ``available_now`` it stops once the feeds are drained.
    """
    stream = read_feed_streams(spark, feed_paths, max_bytes)
    create_table_if_missing(spark, raw_path, BRONZE_TRIPS, SLICE_COLUMNS)
    first = [True]

    def write_batch(batch: DataFrame, _: int) -> None:
        append_once(batch, raw_path, first[0])
        first[0] = False

    writer = stream.writeStream.foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now).start()


def stream_feeds_into_mart(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    wh: Warehouse,
    checkpoint: str,
    first_month: str = "0000-00",
    last_month: str = "9999-99",
    available_now: bool = True,
    max_bytes: int = 4 << 30,
):
    """Append feed rows to the raw table of a warehouse and keep gold current.

    Feed months from ``first_month`` to ``last_month`` (yyyy-mm) are taken.  After each micro-batch gold
    takes in the slices that it touched, dimensions and moved service keys
    included.  Slices can be reloaded between streams.  A stream that is stopped
    anywhere goes on from its checkpoint and makes good what was left undone.
    """
    stream = read_feed_streams(spark, feed_paths, max_bytes).where(F.col("source_month").between(first_month, last_month))
    create_table_if_missing(spark, wh.raw_trips, BRONZE_TRIPS, SLICE_COLUMNS)
    first = [True]

    def write_batch(batch: DataFrame, _: int) -> None:
        slices = [tuple(r) for r in batch.select(*SLICE_COLUMNS).distinct().collect()]
        if slices:
            mark_behind(spark, wh, slices)
            append_once(batch, wh.raw_trips, first[0])
            catch_up_gold(spark, wh)
        first[0] = False

    writer = stream.writeStream.foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now).start()


def append_once(batch: DataFrame, raw_path: str, replayed: bool = True) -> None:
    """Append a micro-batch to the raw table unless an earlier try did.

    Only the first batch after a start can be ``replayed``; the others are
    appended without a look at what is stored.

    A replayed batch has the ingest_ts of its first try.  Rows that carry it
    already are what a stopped try left, so their slices are written anew
    without them.
    """
    if not replayed:
        append_partitions(batch, raw_path, SLICE_COLUMNS)
        return
    spark = batch.sparkSession
    shared_dir(spark)
    slices = batch.groupBy(*SLICE_COLUMNS).agg(F.max("ingest_ts").alias("ingest_ts")).collect()
    if not slices:
        return
    wanted = reduce(
        Column.__or__,
        ((F.col("source_month") == r["source_month"]) & (F.col("service_type") == r["service_type"]) for r in slices),
    )
    stored = read_table(spark, raw_path, BRONZE_TRIPS).where(wanted)
    left_over = F.col("ingest_ts") == F.lit(slices[0]["ingest_ts"])
    if stored.where(left_over).isEmpty():
        append_partitions(batch, raw_path, SLICE_COLUMNS)
    else:
        others = stored.where(~left_over).checkpoint()
        replace_partitions(others.unionByName(batch), raw_path, SLICE_COLUMNS)


def read_streamed_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return read_table(spark, raw_path, BRONZE_TRIPS)


def stream_silver_with_quarantine(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    silver_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_bytes: int = 4 << 30,
):
    """Clean each micro-batch into valid trips and quarantined rejects.

    Both outputs are partitioned by micro-batch id and written with dynamic
    partition overwrite, so a batch replayed after a failure replaces its
    own earlier output.
    """
    stream = read_feed_streams(spark, feed_paths, max_bytes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Reading the files twice is cheaper than holding the batch in memory.
        tag = F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
        replace_partitions(silver.silver_trips(batch).select("*", tag), silver_path, [BATCH_COLUMN])
        replace_partitions(silver.rejected_trips(batch).select("*", tag), quarantine_path, [BATCH_COLUMN])

    writer = stream.writeStream.foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now).start()


def read_batched(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by a per-batch writer, without the batch column.

    No rows if no batch had any.
    """
    return read_table(spark, path, schema)


HOURLY_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


def stream_hourly_zone_counts(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_bytes: int = 4 << 30,
):
    """Maintain valid-trip counts per pickup hour and zone.

    The running counts live in the query's state store; each micro-batch
    emits only the groups it changed (update mode), tagged with its batch
    id.  The current count of a group is its row from the latest batch.
    """
    trips = silver.silver_trips(read_feed_streams(spark, feed_paths, max_bytes))
    counts = trips.groupBy(F.window("pickup_at", "1 hour").alias("w"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    updates = counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "pu_location_id",
        F.col("trips").cast("bigint").alias("trips"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select("*", F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
        replace_partitions(tagged, out_path, [BATCH_COLUMN])

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    return _run(writer, checkpoint, available_now).start()


def current_hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest count of every (hour, zone) group."""
    rows = spark.read.schema(HOURLY_COUNTS).parquet(out_path)
    latest = rows.groupBy("window_start", "pu_location_id").agg(
        F.max_by(F.struct("window_end", "trips"), BATCH_COLUMN).alias("r")
    )
    return latest.select("window_start", F.col("r.window_end").alias("window_end"), "pu_location_id", F.col("r.trips").alias("trips"))

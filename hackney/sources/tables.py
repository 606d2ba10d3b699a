"""Writers and readers of stored tables.

Tables are Parquet folders addressed by path, so the same code runs on a
local disk, HDFS or an object store.  Partitioned tables are replaced one
partition at a time with Spark's dynamic partition overwrite.  Files are compressed with
zstd, as most of a fact's bytes are keys in hexadecimal digits, which it halves.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table; with ``schema`` the columns come back in its order and
    types, partition columns included."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder; none if there is no such folder."""
    if not table_exists(spark, folder):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listed = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)
    return [status.getPath().getName() for status in listed]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, True).close()


def create_table_if_missing(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty typed table on first use; keep an existing one."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


CODEC = "zstd"
#: Bytes of a row group.  A task holds one for each partition that it writes side by side, and reads about one.
ROW_GROUP = 16 << 20


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode(mode).option("compression", CODEC).option("parquet.block.size", ROW_GROUP)


def _bytes(size: str) -> int:
    """The bytes of a size setting such as 128m."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def small_scans(spark: SparkSession):
    """Let each task read about one row group of the trip tables.

    A compressed trip takes some 20 bytes but much work.  Spark's parts of 128 MB hold millions of
    trips, so most cores have nothing to do while one month is loaded, and what a
    task holds grows with the files.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, min(_bytes(before), ROW_GROUP))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def _open_files(spark: SparkSession, files: int = 12):
    """Let each task write up to ``files`` partitions side by side, from small parts of what it reads.

    Spark otherwise sorts a task's rows by partition first, which takes the memory of
    all of them and soon spills.  Rows of any further partitions are still sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        with small_scans(spark):
            yield
    finally:
        spark.conf.set(name, before)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others survive."""
    writer = _writer(df, "overwrite").option("partitionOverwriteMode", "dynamic")
    with _open_files(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def append_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Add rows to the partitions they belong to."""
    with _open_files(df.sparkSession):
        _writer(df, "append").partitionBy(*partition_by).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table."""
    writer = _writer(df, "overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _open_files(df.sparkSession):
        writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export with a header row, replacing the target folder."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_bucketed(
    spark: SparkSession, df: DataFrame, name: str, path: str, buckets: int, column: str
) -> DataFrame:
    """Store ``df`` hash-bucketed on ``column`` as a catalog table at ``path``."""
    (
        df.write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, column)
        .sortBy(column)
        .saveAsTable(name)
    )
    return spark.table(name)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 8,
) -> None:
    """Append rows to a relational table in batches of ``batch_size``.

    The table is created when missing, with the DataFrame's columns.  The
    number of concurrent writers is capped so the database is not flooded.
    """
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    writer = out.write.mode("append").option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.jdbc(url, table)

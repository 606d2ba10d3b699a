"""Readers of the delivered trip feeds, the zone lookup and other inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators.conform import check_service, conform_feed, normalize_column_names, union_feeds
from hackney.schemas import BRONZE_ZONES, MISSING_TOKENS

# Feed tables of a delivery folder, by service.
FEED_TABLES = {"yellow": "yellow_trips", "green": "green_trips"}
ZONE_TABLE = "taxi_zones"


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def monthly_feed_path(root: str, service_type: str, year: int, month: int | str) -> str:
    """``{root}/{service}_tripdata_{year}-{MM}.parquet`` for one monthly file."""
    service = check_service(service_type)
    mm = str(month).strip().zfill(2)
    return f"{root.rstrip('/')}/{service}_tripdata_{int(year)}-{mm}.parquet"


def scan_monthly_feed(
    spark: SparkSession, root: str, service_type: str = "yellow", year: int = 2021, month: int | str = "01"
) -> DataFrame:
    """One monthly file, with its feed month taken from the parameters."""
    mm = str(month).strip().zfill(2)
    df = spark.read.parquet(monthly_feed_path(root, service_type, year, mm))
    return df.withColumn("feed_month", F.lit(f"{int(year)}-{mm}"))


def conformed_feed(
    spark: SparkSession, path: str, service_type: str, load_ts: dt.datetime | None = None
) -> DataFrame:
    """One delivered feed table in the raw trip layout."""
    return conform_feed(spark.read.parquet(path), service_type, load_ts or utc_now())


def conformed_feeds(
    spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Both delivered feeds of a folder, conformed and stacked."""
    load_ts = load_ts or utc_now()
    return union_feeds(
        *[
            conformed_feed(spark, table_path(source_dir, table), service, load_ts)
            for service, table in FEED_TABLES.items()
        ]
    )


def missing_to_null(c: str) -> F.Column:
    """A text value equal to one of the missing-value tokens becomes NULL."""
    col = F.col(c)
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None)).otherwise(col)


def clean_zone_lookup(df: DataFrame) -> DataFrame:
    """The delivered lookup with normalized names, typed id, tokens as NULL.

    Text is otherwise kept verbatim, blanks and case included.
    """
    df = normalize_column_names(df)
    cols = []
    for field in BRONZE_ZONES.fields:
        if field.name == "locationid":
            cols.append(F.col("locationid").cast("int").alias("locationid"))
        elif field.name in df.columns:
            cols.append(missing_to_null(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.lit(None).cast("string").alias(field.name))
    return df.select(*cols)


def read_zone_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The delivered zone lookup, as Parquet or as a headed text file.

    A text file is read with every value as text (no inference), so tokens
    and blanks reach ``clean_zone_lookup`` untouched.
    """
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        raw = spark.read.parquet(path)
    return clean_zone_lookup(raw)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with inferred column types."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a streaming file source accepts for ``path``.

    Streaming sources read folders or glob patterns.  A folder is used as
    it is; a single delivered file is addressed by a glob matching only it
    (its first character as a one-letter class).
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/[{name[0]}]{name[1:]}"

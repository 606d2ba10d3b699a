"""Lasting names for a stored mart, so that any session can query it in SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hackney.jobs.mart import FACT_PARTITIONS, Warehouse, publish_silver_views
from hackney.schemas import BRONZE_TRIPS, BRONZE_ZONES, GOLD_SCHEMAS, SLICE_COLUMNS


def publish_catalog(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Name the relations of a warehouse in the databases bronze, silver and gold.

    Raw and gold tables are external tables over the stored files.  Silver
    relations are views that store no rows and follow the raw tables.
    Publishing again points the names at the warehouse given, and takes in
    months that were added since.

    Returns (layer, relation_name, kind, column_count, row_count), read by
    name from a new session.
    """
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    _name_table(spark, "bronze.taxi_trips", wh.raw_trips, BRONZE_TRIPS, SLICE_COLUMNS)
    _name_table(spark, "bronze.taxi_zones", wh.raw_zones, BRONZE_ZONES)
    for name, schema in GOLD_SCHEMAS.items():
        _name_table(spark, f"gold.{name}", wh.gold(name), schema, FACT_PARTITIONS if name == "fact_trips" else ())
    views = publish_silver_views(spark, wh, prefix="silver.", lasting=True)

    names = ["bronze.taxi_trips", "bronze.taxi_zones", *(f"silver.{v}" for v in views), *(f"gold.{t}" for t in GOLD_SCHEMAS)]
    reader = spark.newSession()
    rows = []
    for name in names:
        layer, relation = name.split(".")
        kind = "view" if layer == "silver" else "table"
        columns = len(reader.table(name).columns)
        rows.append(
            f"SELECT '{layer}' AS layer, '{relation}' AS relation_name, '{kind}' AS kind, "
            f"{columns} AS column_count, count(*) AS row_count FROM {name}"
        )
    return reader.sql(" UNION ALL ".join(rows))


def _name_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Point a name at stored files; only a name is ever replaced, never rows."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and holds rows of its own")
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)

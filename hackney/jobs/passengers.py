"""Numeric clean-up of the passenger list, exported as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.operators.aggregates import fill_with_upper_median
from hackney.schemas import PASSENGER_NUMBERS
from hackney.sources.feeds import read_csv_inferred
from hackney.sources.tables import write_csv

NUMBERS_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if kind == "double" else T.IntegerType())
        for name, kind in PASSENGER_NUMBERS
    ]
)


def passenger_numbers(manifest: DataFrame) -> DataFrame:
    """The six numeric columns, typed; a missing column is an error."""
    missing = [n for n, _ in PASSENGER_NUMBERS if n not in manifest.columns]
    if missing:
        raise ValueError(f"passenger list lacks {missing}")
    return manifest.select(*[F.col(n).cast(kind).alias(n) for n, kind in PASSENGER_NUMBERS])


def clean_passenger_numbers(spark: SparkSession, manifest: DataFrame, csv_path: str) -> DataFrame:
    """Fill each numeric column's gaps with its upper median, write CSV.

    Returns the exported file read back with the numeric types.
    """
    numbers = passenger_numbers(manifest)
    filled = fill_with_upper_median(numbers, [n for n, _ in PASSENGER_NUMBERS])
    write_csv(filled, csv_path)
    return spark.read.schema(NUMBERS_SCHEMA).option("header", True).csv(csv_path)


def clean_passenger_csv(spark: SparkSession, csv_in: str, csv_out: str) -> DataFrame:
    """The same clean-up for a passenger list delivered as a headed CSV."""
    return clean_passenger_numbers(spark, read_csv_inferred(spark, csv_in), csv_out)

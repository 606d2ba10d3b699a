"""The whole mart as lazily derived DataFrames over a folder of delivered feeds.

``Mart`` wires raw feeds -> bronze -> silver -> gold without writing
anything, so every query built on it reads the delivered tables and Catalyst
plans the complete chain (pruning columns, pushing the year range into the
feed scans).  Stored tables, written by the jobs in ``hackney.jobs``, are
wrapped by ``Gold`` directly.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hackney.operators.checks import check_unique_key
from hackney.plans import gold as gold_models
from hackney.plans import silver as silver_models
from hackney.sources.feeds import (
    ZONE_TABLE,
    conformed_feeds,
    read_zone_file,
    table_path,
    utc_now,
)


class Mart:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        load_ts: dt.datetime | None = None,
        validate_zones: bool = True,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.load_ts = load_ts or utc_now()
        self.validate_zones = validate_zones

    @cached_property
    def bronze_trips(self) -> DataFrame:
        return conformed_feeds(self.spark, self.source_dir, self.load_ts)

    @cached_property
    def bronze_zones(self) -> DataFrame:
        zones = read_zone_file(self.spark, table_path(self.source_dir, ZONE_TABLE))
        if self.validate_zones:
            check_unique_key(zones, "locationid")
        return zones

    @cached_property
    def silver_trips(self) -> DataFrame:
        return silver_models.silver_trips(self.bronze_trips)

    @cached_property
    def rejected_trips(self) -> DataFrame:
        return silver_models.rejected_trips(self.bronze_trips)

    @cached_property
    def silver_zones(self) -> DataFrame:
        return silver_models.silver_zones(self.bronze_zones)

    @cached_property
    def silver_trips_enriched(self) -> DataFrame:
        return silver_models.silver_trips_enriched(self.silver_trips, self.silver_zones)

    @cached_property
    def gold(self) -> gold_models.Gold:
        return gold_models.build_gold(self.silver_trips, self.silver_zones)

"""Gold models: five dimensions and the trip fact of the star schema.

Dimensions are distinct values of small domains (days, services, payment
labels, vendors, lookup zones).  Each is one partial aggregation over silver
followed by a tiny shuffle.  The fact is a single map-side pass over silver:
keys that are a function of the row (payment label, vendor text, date) are
computed in place, and the two keys that depend on other data (the service
number and the zone's existence in the lookup) come from broadcast lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.expressions import (
    composite_hash_key,
    date_int_key,
    hash_key,
    normalize_text,
    payment_label,
    plain_number_text,
    present_text,
    timestamp_text,
    vendor_text,
    weekday_number,
)
from hackney.operators.joins import lookup_key
from hackney.operators.ranking import sequence_key
from hackney.schemas import FACT_COLUMNS


def _date_rows(days: DataFrame) -> DataFrame:
    return days.select(
        date_int_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").cast("int").alias("year"),
        F.month("date_day").cast("int").alias("month"),
        F.dayofmonth("date_day").cast("int").alias("day"),
        weekday_number("date_day").alias("day_of_week"),
    )


def dim_date(trips: DataFrame) -> DataFrame:
    """One row per calendar day with at least one pickup."""
    days = trips.select(F.to_date("pickup_at").alias("date_day")).where(
        F.col("date_day").isNotNull()
    ).distinct()
    return _date_rows(days)


def dim_service_type(trips: DataFrame) -> DataFrame:
    """Non-blank normalized services numbered alphabetically from 1.

    Keys are positions, so a new service shifts them: rebuild the dimension
    and the fact together.
    """
    names = (
        trips.where(present_text("service_type"))
        .select(normalize_text("service_type").alias("service_type"))
        .distinct()
    )
    return sequence_key(names, "service_type", "service_type_key")


def dim_payment_type(trips: DataFrame) -> DataFrame:
    """Observed payment labels keyed by the md5 of the label."""
    labels = trips.select(payment_label("payment_type").alias("payment_type")).distinct()
    return labels.select(hash_key("payment_type").alias("payment_type_key"), "payment_type")


def dim_vendor(trips: DataFrame) -> DataFrame:
    """Observed vendor ids as text, 'unknown' for a missing id, keyed by md5."""
    vendors = trips.select(vendor_text("vendor_id").alias("vendor_id")).distinct()
    return vendors.select(hash_key("vendor_id").alias("vendor_key"), "vendor_id")


def dim_zone(zones: DataFrame) -> DataFrame:
    """Every distinct lookup zone, used or not, keyed by md5 of its id."""
    return zones.distinct().select(
        hash_key("location_id").alias("zone_key"),
        "location_id",
        "borough",
        "zone",
        "service_zone",
    )


def trip_fact_key() -> F.Column:
    """md5 over the trip's content fields joined by '|'."""
    return composite_hash_key(
        normalize_text("service_type"),
        F.col("source_month"),
        timestamp_text("pickup_at"),
        timestamp_text("dropoff_at"),
        plain_number_text("pu_location_id"),
        plain_number_text("do_location_id"),
        plain_number_text("vendor_id"),
        plain_number_text("payment_type"),
        plain_number_text("passenger_count"),
        plain_number_text("trip_distance"),
        plain_number_text("fare_amount"),
        plain_number_text("tip_amount"),
        plain_number_text("total_amount"),
    )


def fact_trips(trips: DataFrame, service_dim: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """One row per silver trip, repeats kept, with its hash and foreign keys.

    ``service_dim`` holds at most one row per service a raw load accepts
    (two), so it is broadcast without a count; ``zone_dim`` is broadcast after
    a size check.  A zone id missing from the lookup gets a NULL key.
    """
    keyed = trips.select(
        "*",
        trip_fact_key().alias("trip_fact_key"),
        normalize_text("service_type").alias("__service"),
        hash_key(payment_label("payment_type")).alias("payment_type_key"),
        hash_key(vendor_text("vendor_id")).alias("vendor_key"),
        date_int_key("pickup_at").alias("pickup_date_key"),
    )
    keyed = lookup_key(
        keyed,
        service_dim,
        on={"__service": "service_type"},
        take={"service_type_key": "service_type_key"},
        dim_bounded=True,
    )
    zones = zone_dim.select("location_id", "zone_key")
    keyed = lookup_key(keyed, zones, on={"pu_location_id": "location_id"}, take={"zone_key": "pu_location_key"})
    keyed = lookup_key(keyed, zones, on={"do_location_id": "location_id"}, take={"zone_key": "do_location_key"})
    return keyed.select(*FACT_COLUMNS)


def trip_members(trips: DataFrame) -> DataFrame:
    """Distinct dimension members per feed slice, with their trip counts.

    One pass over the trips yields a summary whose size is bounded by the
    number of days, labels and vendors of each slice, not by trips.  The
    date, service, payment and vendor dimensions are distinct projections of
    it, so a reloaded slice only needs its own members recomputed.
    """
    return trips.groupBy(
        "source_month",
        "service_type",
        F.when(present_text("service_type"), normalize_text("service_type")).alias("service_name"),
        F.to_date("pickup_at").alias("date_day"),
        payment_label("payment_type").alias("payment_type"),
        vendor_text("vendor_id").alias("vendor_id"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("trips"))


def dims_from_members(members: DataFrame) -> dict[str, DataFrame]:
    """The date, service, payment and vendor dimensions from slice members."""
    days = members.select("date_day").where(F.col("date_day").isNotNull()).distinct()
    services = (
        members.select(F.col("service_name").alias("service_type"))
        .where(F.col("service_type").isNotNull())
        .distinct()
    )
    labels = members.select("payment_type").distinct()
    vendors = members.select("vendor_id").distinct()
    return {
        "dim_date": _date_rows(days),
        "dim_service_type": sequence_key(services, "service_type", "service_type_key"),
        "dim_payment_type": labels.select(hash_key("payment_type").alias("payment_type_key"), "payment_type"),
        "dim_vendor": vendors.select(hash_key("vendor_id").alias("vendor_key"), "vendor_id"),
    }


@dataclass(frozen=True)
class Gold:
    """The five dimensions and the fact, as DataFrames (stored or derived)."""

    dim_date: DataFrame
    dim_service_type: DataFrame
    dim_payment_type: DataFrame
    dim_vendor: DataFrame
    dim_zone: DataFrame
    fact_trips: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_service_type": self.dim_service_type,
            "dim_payment_type": self.dim_payment_type,
            "dim_vendor": self.dim_vendor,
            "dim_zone": self.dim_zone,
            "fact_trips": self.fact_trips,
        }


def build_gold(trips: DataFrame, zones: DataFrame) -> Gold:
    """All gold tables from silver trips and silver zones.

    The dimensions that the enriched view would feed are derived from the
    plain silver trips: the enrichment adds zone names only, one row per
    trip, so the distinct dates, labels and vendors are the same.
    """
    service = dim_service_type(trips)
    zone = dim_zone(zones)
    return Gold(
        dim_date=dim_date(trips),
        dim_service_type=service,
        dim_payment_type=dim_payment_type(trips),
        dim_vendor=dim_vendor(trips),
        dim_zone=zone,
        fact_trips=fact_trips(trips, service, zone),
    )

"""Reusable operators on small built frames."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hackney.functions import expressions as X
from hackney.operators.checks import BatchError, check_batch, null_rows, orphan_rows, repeated_values
from hackney.operators.conform import conform_feed, normalize_column_names, rename_aliases
from hackney.operators.joins import broadcast_if_small, join_roles, lookup_key


def test_name_normalization_and_aliases(spark):
    df = spark.createDataFrame([(1, 2)], " VendorID int, Airport_fee int")
    assert normalize_column_names(df).columns == ["vendorid", "airport_fee"]
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "a int, A int"))
    aliased = rename_aliases(spark.createDataFrame([(7,)], "vendor_id int"))
    assert aliased.columns == ["vendorid"]


def test_conform_feed_types_and_missing_columns(spark):
    feed = spark.createDataFrame(
        [("2021-01", 2, 1.005, float("nan"))], "feed_month string, VendorID long, fare_amount double, tip_amount double"
    )
    row = conform_feed(feed, " Yellow ", dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)).first()
    assert (row["service_type"], row["source_month"], row["vendorid"]) == ("yellow", "2021-01", 2)
    assert row["fare_amount"] == Decimal("1.0050") and row["tip_amount"] is None
    assert row["lpep_pickup_datetime"] is None and row["trip_type"] is None
    with pytest.raises(ValueError):
        conform_feed(feed, "purple", dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc))


def test_checks(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "k int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert null_rows(child, "k").count() == 1
    assert [tuple(r) for r in repeated_values(child, "k").collect()] == [(2, 2)]
    assert [r["k"] for r in orphan_rows(child, "k", parent, "k").collect()] == [9]
    with pytest.raises(BatchError):
        check_batch(child.limit(0))
    with pytest.raises(BatchError):
        check_batch(child, ["missing"])


def test_lookups_and_roles(spark):
    trips = spark.createDataFrame([(1, 2), (3, None)], "pu int, do int")
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "id int, name string")
    keyed = lookup_key(trips, zones, on={"pu": "id"}, take={"name": "pu_name"})
    assert sorted((r["pu"], r["pu_name"]) for r in keyed.collect()) == [(1, "A"), (3, None)]
    roles = join_roles(trips, zones, {"p_": "pu", "d_": "do"}, "id", ["name"])
    assert {r["pu"]: (r["p_name"], r["d_name"]) for r in roles.collect()} == {1: ("A", "B"), 3: (None, None)}
    plan = broadcast_if_small(zones)._jdf.queryExecution().logical().toString()
    assert "ResolvedHint" in plan or "broadcast" in plan.lower()


def test_plain_number_text_and_keys(spark):
    df = spark.createDataFrame(
        [(Decimal("25.5000"),), (Decimal("20.0000"),), (Decimal("-0.3000"),), (Decimal("0.0000"),), (Decimal("100.0000"),)],
        "x decimal(18,4)",
    )
    assert [r[0] for r in df.select(X.plain_number_text("x")).collect()] == ["25.5", "20", "-0.3", "0", "100"]
    ints = spark.createDataFrame([(100,), (None,)], "x int")
    assert [r[0] for r in ints.select(X.plain_number_text("x")).collect()] == ["100", None]
    key = spark.range(1).select(X.composite_hash_key(F.lit("a"), F.lit(None), F.lit("b"))).first()[0]
    assert key == hashlib.md5(b"a||b").hexdigest()

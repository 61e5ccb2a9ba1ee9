"""Numbering a table in many tasks gives the places of a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastral.operators.numbering import numbered


def test_places_follow_the_order(spark):
    rows = spark.range(0, 5_000, 1, 7).select((F.col("id") * 7919 % 5_003).alias("value"), F.lit("x").alias("other"))
    found = numbered(rows, F.desc("value")).collect()
    assert [r["value"] for r in sorted(found, key=lambda r: r["position"])] == sorted((r["value"] for r in found), reverse=True)
    assert sorted(r["position"] for r in found) == list(range(5_000))


def test_equal_and_missing_values_get_places_of_their_own(spark):
    rows = spark.createDataFrame([("a",), (None,), ("a",), (None,), ("b",)], "value string")
    found = sorted(numbered(rows, F.asc_nulls_first("value"), name="place").collect(), key=lambda r: r["place"])
    assert [tuple(r) for r in found] == [(None, 0), (None, 1), ("a", 2), ("a", 3), ("b", 4)]


def test_no_rows(spark):
    assert numbered(spark.createDataFrame([], "value string"), F.asc("value")).collect() == []

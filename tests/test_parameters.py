"""Odd parameters and key texts: no rows or a marked row, never an error."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastral.functions.cleaning import is_valid_decimal
from cadastral.plans import lookup, partners


def test_a_missing_partner_parameter_gives_no_rows(spark, sf001):
    assert partners.partner_lookup(spark, sf001).count() > 0
    assert partners.partner_lookup(spark, sf001, year=None).count() == 0
    assert partners.partner_lookup(spark, sf001, month=None).count() == 0
    assert partners.partner_lookup(spark, sf001, key=None).count() == 0


def test_a_request_with_a_wordy_year_answers_nothing(spark, sf001):
    requests = spark.createDataFrame([("set", "9", "00000001")], "year string, month string, cnpj_basico string")
    assert lookup.bulk_lookup(spark, sf001, requests).count() == 0


def test_a_lookup_of_a_wordy_year_answers_nothing(spark, sf001):
    assert lookup.lookup(spark, sf001, "set", 9, "00000001").count() == 0


def test_a_final_newline_is_part_of_the_text(spark):
    texts = spark.createDataFrame([("12,5",), ("12,5\n",)], "capital string")
    assert [r[0] for r in texts.select(is_valid_decimal(F.col("capital"))).collect()] == [True, False]

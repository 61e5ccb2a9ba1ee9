"""Readers for the registry tables.

A source folder holds one Parquet table per dataset, named after the stored
table (``company_records``, ``activity_codes`` and so on). Raw tables keep the
dump's text; typed tables apply the registry's reading rules on top, as lazy
column expressions, so column pruning and filter pushdown still reach the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.catalog import NULL_TOKENS, Dataset, dataset
from cadastral.functions.cleaning import is_null_token, lenient_date, null_if_token, strict_capital


def table_path(source_dir: str, table: str) -> str:
    """Location of a table inside a source folder.

    Accepts both a single Parquet file named ``<table>.parquet`` and a folder
    of that name (as Spark writes it).
    """
    return os.path.join(source_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The table as stored: dump text in every field, year and month as ints."""
    return spark.read.parquet(table_path(source_dir, table))


def typed_columns(ds: Dataset, strict: bool = True, tokens: bool = True) -> list[Column]:
    """Typed expressions for every declared column of a dataset.

    Text fields equal to a null token become NULL; dates are parsed leniently;
    the capital is read strictly (a malformed non-NULL value fails the job)
    unless strict is False, in which case it becomes NULL. ``tokens=False`` tells
    that null tokens have become NULL before.
    """
    from cadastral.functions.cleaning import lenient_capital

    text = null_if_token if tokens else F.col
    cols = []
    for name, type_name in ds.columns:
        if type_name == "date":
            expr = lenient_date(text(name))
        elif type_name == "double":
            expr = strict_capital(name, name) if strict else lenient_capital(name)
        else:
            expr = text(name)
        cols.append(expr.alias(name))
    return cols


def type_records(raw: DataFrame, table: str, strict: bool = True, tokens: bool = True) -> DataFrame:
    """Apply the reading rules to a raw table, keeping year and month."""
    ds = dataset(table)
    return raw.select(*typed_columns(ds, strict, tokens), F.col("year").cast("int"), F.col("month").cast("int"))


def read_typed(
    spark: SparkSession, source_dir: str, table: str, strict: bool = True
) -> DataFrame:
    """Typed table: the raw table with the registry's reading rules applied."""
    return type_records(read_raw(spark, source_dir, table), table, strict)


class Tables:
    """Lazy access to the raw and typed tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, table)

    def typed(self, table: str, strict: bool = True) -> DataFrame:
        return read_typed(self.spark, self.source_dir, table, strict)

    def typed_key(self, table: str, column: str, key: str | None, strict: bool = True, year=None, month=None) -> DataFrame:
        """Typed rows whose text key equals ``key`` exactly (and of one month
        when given), filtered on the raw columns so the filter reaches the
        Parquet scan. A key that is NULL or a null token matches nothing.
        """
        raw = self.raw(table)
        if key is None or key in NULL_TOKENS:
            cond = F.lit(False)
        else:
            cond = F.col(column) == F.lit(key)
        if year is not None and month is not None:
            cond = cond & (F.col("year") == int(year)) & (F.col("month") == int(month))
        return type_records(raw.where(cond), table, strict)

    def typed_keyed(self, table: str, column: str = "cnpj_basico", strict: bool = True) -> DataFrame:
        """The typed table, open to filters on a text key that is not known yet.

        Rows with a key keep the raw column, so an equality filter on the result
        reaches the Parquet scan; such a filter drops the scan of the other rows.
        """
        raw, ds = self.raw(table), dataset(table)
        without = F.coalesce(is_null_token(column), F.lit(True))

        def typed(rows: DataFrame, key: Column) -> DataFrame:
            columns = zip(ds.column_names, typed_columns(ds, strict), strict=True)
            return rows.select(*[key.alias(n) if n == column else c for n, c in columns], F.col("year").cast("int"), F.col("month").cast("int"))

        return typed(raw.where(~without), F.col(column)).unionByName(typed(raw.where(without), F.lit(None).cast("string")))

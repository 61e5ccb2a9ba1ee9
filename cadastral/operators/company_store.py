"""The record tables laid out by company.

Every month of every table is divided into the same number of parts by a hash of the company
key, and sorted by it within a part. They are Spark's bucketed tables, so

* a lookup reads only the part that holds its company, and skips the row groups in
  it whose range of keys does not fit;
* a join of two tables on the company key, or a grouping by it, needs no shuffle.

A part of a month is one file. A store of large months takes more parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.catalog import dataset

KEY = "cnpj_basico"
PARTS = 16


def write_company_ordered(rows: DataFrame, table: str, store_dir: str, name: str, parts: int = PARTS) -> DataFrame:
    """Write a typed table with all its months and register it as ``name``."""
    # Spark deals the rows to tasks by the same hash as to parts, so each task writes one part.
    dealt = rows.repartition(parts, KEY).write.partitionBy("year", "month").bucketBy(parts, KEY).sortBy(KEY)
    dealt.option("path", f"{store_dir}/{table}").saveAsTable(name)
    return rows.sparkSession.table(name)


def open_company_ordered(spark: SparkSession, table: str, store_dir: str, name: str, parts: int = PARTS) -> DataFrame:
    """Register a table that another session has written."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dataset(table).schema().fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (year, month) "
        f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {parts} BUCKETS LOCATION '{store_dir}/{table}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def part_number() -> Column:
    """The part that a stored row lies in, from its file's name."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_(\d+)(?:\.[^_]*)?$", 1).cast("int")


def companies(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per company of any table: its records in each, and the first and last part they lie in.

    Each task counts the companies of its own part, so only one row per company and table is shuffled.
    """
    counted = [
        t.where(F.col(KEY).isNotNull())
        .withColumn("part", part_number())
        .groupBy(KEY)
        .agg(F.count("*").alias("rows"), F.min("part").alias("first_part"), F.max("part").alias("last_part"))
        .withColumn("table_name", F.lit(name))
        for name, t in tables.items()
    ]
    totals = [F.coalesce(F.sum(F.when(F.col("table_name") == n, F.col("rows"))), F.lit(0)).alias(n) for n in tables]
    united = reduce(DataFrame.unionByName, counted).groupBy(KEY)
    return united.agg(*totals, F.min("first_part").alias("first_part"), F.max("last_part").alias("last_part"))


def layout_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, year, month, rows, companies, scattered, largest_part), counted from the store.

    ``scattered`` counts the companies whose records, over all tables and months, lie in several parts.
    """
    scattered = companies(tables).where("first_part != last_part").select(KEY, F.lit(1).alias("scattered"))
    reports = []
    for name, table in tables.items():
        held = table.withColumn("part", part_number()).groupBy("year", "month", KEY, "part").agg(F.count("*").alias("rows"))
        parts = (
            held.join(scattered, KEY, "left")
            .groupBy("year", "month", "part")
            .agg(F.sum("rows").alias("rows"), F.count(KEY).alias("companies"), F.count("scattered").alias("scattered"))
        )
        months = parts.groupBy("year", "month").agg(
            *[F.sum(c).alias(c) for c in ("rows", "companies", "scattered")], F.max("rows").alias("largest_part")
        )
        reports.append(months.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)

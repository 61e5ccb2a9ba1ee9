"""Default parameters for the registered jobs.

Jobs take their period and key as arguments. When one is left out, it is
resolved from the data with a single small aggregate: the latest month in the
table, and for lookups the company with the most establishment rows in that
month (the heaviest single lookup, useful for timing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.functions.cleaning import null_if_token


def latest_period(df: DataFrame) -> tuple[int, int]:
    """The latest (year, month) present in a table with year and month columns."""
    row = df.select((F.col("year") * 100 + F.col("month")).alias("ym")).agg(F.max("ym")).first()
    if row is None or row[0] is None:
        raise ValueError("the table holds no month")
    return int(row[0]) // 100, int(row[0]) % 100


def earliest_ym(df: DataFrame) -> int:
    """The earliest month of a table as year * 100 + month (0 when empty)."""
    row = df.agg(F.min(F.col("year") * 100 + F.col("month"))).first()
    return 0 if row is None or row[0] is None else int(row[0])


def previous_month(year: int, month: int) -> tuple[int, int]:
    return (year - 1, 12) if month == 1 else (year, month - 1)


def resolve_period(df: DataFrame, year: int | None, month: int | None) -> tuple[int, int]:
    if year is None or month is None:
        ly, lm = latest_period(df)
        return (ly if year is None else int(year)), (lm if month is None else int(month))
    return int(year), int(month)


def heaviest_company(establishments_raw: DataFrame, year: int, month: int) -> str | None:
    """Company key with the most establishment rows that month (ties: smallest key)."""
    key = null_if_token("cnpj_basico")
    row = (
        establishments_raw.where((F.col("year") == year) & (F.col("month") == month))
        .select(key.alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .count()
        .orderBy(F.col("count").desc(), F.col("k"))
        .first()
    )
    return None if row is None else row["k"]

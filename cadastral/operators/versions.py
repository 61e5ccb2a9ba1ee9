"""Fold repeated full dumps of a table into spans in which a row stayed the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ascending(columns: list[str]) -> Column:
    """A struct that orders rows column by column, NULLs last."""
    return F.struct(*[f for i, c in enumerate(columns) for f in (F.col(c).isNull().alias(f"none{i}"), F.col(c).alias(f"value{i}"))])


def _digest(row: str, n: int) -> Column:
    """96 bits that are equal for equal rows. The hashes skip NULLs, hence the flags beside the values."""
    fields = [F.coalesce(F.col(f"{row}.value{i}").cast("string"), F.lit("")) for i in range(n)]
    missing = [F.col(f"{row}.none{i}") for i in range(n)]
    return F.struct(F.xxhash64(*fields, *missing), F.hash(*missing, *fields))


def versions(rows: DataFrame, identity: list[str], period: str, latest: int) -> DataFrame:
    """(*identity, valid_from, valid_to, is_current, *other columns): one row per version.

    ``period`` numbers the dumps without gaps; ``latest`` is the last one. A version is a
    longest run of dumps with equal rows for an identity. If a dump holds several
    differing rows for one, the first in ascending order counts, NULLs last. Rows that
    lack a part of the identity are left out.

    The full rows cross the network once, after each task has reduced repeated ones.
    The runs are found on digests, and each version then takes its columns from its
    first dump, where they already lie.
    """
    columns = [c for c in rows.columns if c not in (*identity, period)]
    # The join below adds this filter on its own; stated here, it leaves one shuffle for both uses.
    rows = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in (*identity, period)))
    states = rows.groupBy(*identity, period).agg(F.min(_ascending(columns)).alias("state"))
    marks = states.select(*identity, period, _digest("state", len(columns)).alias("digest"))
    # A run goes on where the dump just before holds the same digest.
    timeline = Window.partitionBy(*identity).orderBy(period)
    goes_on = F.lag(F.struct(F.col("digest"), (F.col(period) + 1).alias("period"))).over(timeline)
    opens = ~goes_on.eqNullSafe(F.struct("digest", F.col(period).alias("period")))
    run = marks.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(timeline))
    spans = run.groupBy(*identity, "run").agg(F.min(period).alias(period), F.max(period).alias("valid_to"))
    found = spans.drop("run").join(states, [*identity, period])
    return found.select(
        *identity,
        F.col(period).alias("valid_from"),
        "valid_to",
        (F.col("valid_to") == latest).alias("is_current"),
        *[F.col(f"state.value{i}").alias(c) for i, c in enumerate(columns)],
    )

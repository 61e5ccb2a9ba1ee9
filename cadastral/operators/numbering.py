"""Number the rows of a table in a given order, in many tasks.

A window function numbers a group in a single task, whatever its size. Here the
rows are dealt into ranges of the order, each range is sorted and numbered by its own
task, and the ranges' sizes then say where each of them begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastral.workspace import shared_root

#: monotonically_increasing_id holds the partition above these bits and the row's place below.
PLACE_BITS = 33


def numbered(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """The rows with their place in the order, from 0, in the column ``name``.

    Rows that are equal in ``order`` get different places, in no fixed order. The rows
    are written to the checkpoint folder once, so their numbers stay as they are.
    """
    shared_root(rows.sparkSession)
    placed = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__id", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("__id", PLACE_BITS)
    place = F.col("__id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    sizes = placed.groupBy(part.alias("__part")).agg((F.max(place) + 1).alias("size"))
    # One row for each partition, however many rows the table has.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("__start"))
    return (
        placed.withColumn("__part", part)
        .join(F.broadcast(starts), "__part")
        .select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("__start") + place).alias(name))
    )

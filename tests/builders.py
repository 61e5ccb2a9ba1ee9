"""Small made-up registry tables for tests, written as a source folder."""

from __future__ import annotations

import os

from cadastral.catalog import dataset


def write_source(spark, folder: str, rows_by_table: dict[str, list[dict]]) -> str:
    """Write raw tables (every field text, year and month ints) to folder.

    Tables not given are written empty, so every job finds all its inputs.
    """
    from cadastral.catalog import ALL_TABLES

    os.makedirs(folder, exist_ok=True)
    for table in ALL_TABLES:
        ds = dataset(table)
        rows = rows_by_table.get(table, [])
        data = [tuple(r.get(c) for c in ds.column_names) + (r.get("year", 2025), r.get("month", 9)) for r in rows]
        spark.createDataFrame(data, ds.raw_schema()).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet")
        )
    return folder

"""Dump texts written month by month and read again."""

from __future__ import annotations

import glob
import os
from collections import Counter

from cadastral.catalog import dataset
from cadastral.plans.exports import month_dump_export
from cadastral.sinks.dump_text import write_month_dumps
from cadastral.workspace import shared_root

COLUMNS = dataset("establishment_records").column_names
#: Made-up field texts that a careless writer would change.
ODD = ['a "quoted" word', '"', '""', "two\nlines", "ends\r\n", ";", " spaces ", "\t", "", None, "NULL", "\\", "\\\"", "São", "#x", "price €", "\U0001f600!"]


def _expected(rows):
    def text(value):
        return (value or "").encode("latin-1", "replace").decode("latin-1")

    return Counter((r["year"], r["month"], *[text(r[c]) for c in COLUMNS]) for r in rows)


def test_many_tasks_write_one_file(spark, scratch_dir):
    """A month that lies in several partitions is never brought together in one task."""
    def parts():
        return set(glob.glob(os.path.join(shared_root(spark), "cadastral-runs", "*", "year=2025", "month=9", "*.gz")))

    before, target = parts(), os.path.join(scratch_dir, "dumps")
    rows = spark.range(0, 1000, 1, 5).selectExpr("string(id) AS a", "repeat('é', int(id % 7)) AS b", "2025 AS year", "9 AS month")
    write_month_dumps(rows, target)
    assert len(parts() - before) == 5
    assert os.listdir(os.path.join(target, "year=2025", "month=9")) == ["dump.csv"]
    with open(os.path.join(target, "year=2025", "month=9", "dump.csv"), encoding="latin-1") as file:
        assert sorted(file) == sorted(f'"{i}";"{"é" * (i % 7)}"\n' for i in range(1000))

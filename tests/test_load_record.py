"""Loading, replacing and emptying made-up archives, with and without a load record."""

import datetime as dt
import os

from test_archives import _archives, _zip

from cadastral.operators.ingest import ingest_archives

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _landing(spark, files: dict[str, bytes], day: int):
    time = dt.datetime(2025, 11, day)
    return spark.createDataFrame([(f"landing/{p}.zip", time, len(c), c) for p, c in files.items()], SCHEMA)


def _codes(*codes: str) -> bytes:
    return _zip([("D", "".join(f'"{c}";"x"\n' for c in codes).encode())])


def test_an_archive_without_records_is_loaded_once(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    empty = _archives(spark, [("landing/2025-10/Paises.zip", _zip([("D", b"")]))])
    runs = [[(r["status"], r["rows"]) for r in ingest_archives(spark, empty, store, default_names=()).collect()] for _ in range(2)]
    assert runs == [[("loaded", 0)], [("skipped", None)]]


def test_no_old_rows_stay_when_a_month_is_loaded_again(spark, scratch_dir):
    store, path = os.path.join(scratch_dir, "store"), "landing/2025-10/Paises.zip"
    for content, left in ((_codes("1", "2"), 2), (_zip([("D", b"")]), 0), (_codes("3"), 1), (b"not a zip", 0)):
        ingest_archives(spark, _archives(spark, [(path, content)]), store, default_names=(), reload=True)
        assert spark.read.parquet(f"{store}/Paises").count() == left


def test_two_folders_of_one_month_load_once(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    twice = _archives(spark, [(f"landing/{month}/Paises.zip", _codes("1")) for month in ("2025-9", "2025-09")])
    statuses = {r["path"]: r["status"] for r in ingest_archives(spark, twice, store, default_names=()).collect()}
    assert statuses == {"landing/2025-09/Paises.zip": "loaded", "landing/2025-9/Paises.zip": "skipped"}
    assert spark.read.parquet(f"{store}/Paises").count() == 1

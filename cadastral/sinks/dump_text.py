"""Write records as dump text, in the registry's own format.

A month is one file, which many tasks write: Spark first writes the records as
compressed parts, wherever they are. The sizes of the parts' texts then say where in the
file each of them begins, and every part is copied to its place by a task of its own.
"""

from __future__ import annotations

import gzip
import os
import shutil
import sys
from urllib.parse import urlparse

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastral.sources.archives import list_files, open_path
from cadastral.workspace import run_folder

# As in the archive scans: executors may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD = ("year", "month")
COPY_BYTES = 4 << 20
#: Above this many parts, a task handles several of them, one after the other.
MAX_TASKS = 20_000


def _measure(batches):
    import pyarrow as pa

    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_path(path) as packed, gzip.open(packed) as text:
                size = sum(map(len, iter(lambda: text.read(COPY_BYTES), b"")))
            yield pa.RecordBatch.from_pylist([{"path": path, "size": size}])


def _copy(batches):
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            os.makedirs(os.path.dirname(row["target"]), exist_ok=True)
            # Not truncated: other tasks write their parts to the same file. A repeated task writes the same again.
            with open_path(row["path"]) as packed, gzip.open(packed) as text, open(os.open(row["target"], os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
                file.seek(row["start"])
                shutil.copyfileobj(text, file, COPY_BYTES)
            yield pa.RecordBatch.from_pylist([{"target": row["target"]}])


def write_month_dumps(records: DataFrame, root: str) -> None:
    """Write one text file for each month, below ``year=<year>/month=<month>`` in root.

    ``records`` has text columns, which are written in their order, and year and month.
    Every field is quoted, NULL becomes an empty field, and a character outside Latin-1
    becomes '?'. root must not exist yet. The compressed parts stay in the run folder.

    Only a file system with paths lets many tasks write one file. Elsewhere, as in an
    object store, a month passes through one task, which streams its rows.
    """
    spark = records.sparkSession

    def write(rows: DataFrame, folder: str, **options) -> None:
        (
            rows.write.partitionBy(*PERIOD)
            .options(sep=";", quote='"', escape='"', quoteAll=True, header=False, encoding="ISO-8859-1", lineSep="\n")
            .options(nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxRecordsPerFile=0)
            .csv(folder, **options)
        )

    place = urlparse(root)
    if place.scheme not in ("", "file"):
        write(records.repartition(*PERIOD), root)
        return
    os.makedirs(place.path)
    staged = run_folder(spark, "dump-parts")
    write(records, staged, compression="gzip")
    parts = list_files(spark, staged, "*.csv.gz").select("path")
    tasks = max(1, min(parts.count(), MAX_TASKS))
    sizes = parts.repartition(tasks).mapInArrow(_measure, "path string, size long")
    month = F.regexp_extract("path", r"([^/]+/[^/]+)/[^/]+$", 1)
    # One row for each part, however many records it has.
    earlier = Window.partitionBy("target").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("target", F.concat(F.lit(f"{place.path}/"), month, F.lit("/_dump.csv"))).withColumn(
        "start", F.coalesce(F.sum("size").over(earlier), F.lit(0))
    )
    written = placed.repartition(tasks).mapInArrow(_copy, "target string").distinct().collect()
    for (target,) in written:  # a name that readers see only once the file is complete
        os.rename(target, os.path.join(os.path.dirname(target), "dump.csv"))

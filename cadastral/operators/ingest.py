"""Monthly load: landed archives to typed, per-name Parquet tables.

For each archive of the requested months the load decides, in order:

* ``skipped`` when the archive's name already holds that month in the store
  (a partition folder with at least one Parquet file), or when another archive
  brings the same month, as with the folders ``2025-9`` and ``2025-09``;
* ``failed`` when the archive is not a readable ZIP, a record has a
  non-empty field beyond the dataset's declared count, or a company capital
  is not a plain decimal number after ',' became '.', or its table cannot be
  written (the other tables still load);
* ``loaded`` otherwise, with the number of records written.

Default names without an archive in a month are reported ``missing``.

Archives are scanned once; the parsed records are written to a staging
table in the session's shared folder, so validation and the writes read them
back instead of unzipping again, and a lost executor does not force a rescan.
Each name is written with dynamic partition overwrite: only the months being
loaded are replaced, and files are published when the write commits, so a
failed archive or a failed job leaves no partial partition. An archive without
records leaves an empty file, so its month counts as loaded. A month that is loaded again
but no longer has records, or no longer loads, is emptied in the same way.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cadastral.catalog import BY_NAME, DEFAULT_ARCHIVE_NAMES
from cadastral.functions.cleaning import is_valid_decimal, null_if_token
from cadastral.sinks.parquet import write_partitioned
from cadastral.sources.archives import scan_zip_records
from cadastral.sources.tables import type_records
from cadastral.workspace import run_folder

log = logging.getLogger(__name__)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

# landing/<YYYY>-<MM>/<Name>.zip, possibly below other folders or a URI.
ARCHIVE_PATTERN = r"(?:^|/)(\d{4})-(\d{1,2})/([^/]+)\.zip$"


def archive_fields(path: Column) -> list[Column]:
    """name, dataset, shard, year and month derived from an archive path."""
    name = F.regexp_extract(path, ARCHIVE_PATTERN, 3)
    digits = F.regexp_extract(name, r"(\d+)$", 1)
    return [
        F.when(name != "", name).alias("name"),
        F.when(name != "", F.regexp_replace(name, r"\d+$", "")).alias("dataset"),
        F.when(digits != "", digits.cast("int")).alias("shard"),
        F.when(name != "", F.regexp_extract(path, ARCHIVE_PATTERN, 1).cast("int")).alias("year"),
        F.when(name != "", F.regexp_extract(path, ARCHIVE_PATTERN, 2).cast("int")).alias("month"),
    ]


def with_archive_fields(archives: DataFrame) -> DataFrame:
    return archives.select("*", *archive_fields(F.col("path")))


def field_count(dataset: Column) -> Column:
    """Declared field count of a dataset name (NULL for unknown datasets)."""
    out = None
    for name, ds in BY_NAME.items():
        out = F.when(dataset == name, F.lit(ds.field_count)) if out is None else out.when(
            dataset == name, F.lit(ds.field_count)
        )
    return out


def record_checks(scanned: DataFrame, archives: DataFrame) -> DataFrame:
    """Per-record checks of a scan, joined to the archive's dataset.

    Adds: n_fields, declared, short (fewer fields than declared), surplus
    (first non-empty field beyond the declared count, else NULL) and
    bad_capital (the capital text when it is not a plain decimal number).
    """
    # A shuffle by path would put all records of an archive into one task.
    meta = F.broadcast(archives.select("path", "dataset"))
    rec = scanned.where(F.col("record_no") > 0).join(meta, "path")
    declared = field_count(F.col("dataset"))
    extra = F.filter(F.slice(F.col("fields"), declared + 1, F.size("fields")), lambda x: x != "")
    capital = null_if_token(F.get(F.col("fields"), 4))
    return rec.select(
        "path",
        "record_no",
        "fields",
        "dataset",
        F.size("fields").alias("n_fields"),
        declared.alias("declared"),
        (F.size("fields") < declared).alias("short"),
        F.when(F.size(extra) > 0, F.get(extra, 0)).alias("surplus"),
        F.when(
            (F.col("dataset") == "Empresas") & capital.isNotNull() & ~is_valid_decimal(capital), capital
        ).alias("bad_capital"),
    )


def loaded_months(spark: SparkSession, store_dir: str) -> dict[str, set[tuple[int, int]]]:
    """Months stored per name: partition folders holding a Parquet file.

    One listing of the whole store (file contents are not read); a missing
    store holds nothing.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(store_dir)
            .select("path")
        )
    except AnalysisException:
        return {}
    pattern = r"/([^/]+)/year=(\d+)/month=(\d+)/[^/]+$"
    rows = (
        files.select(
            F.regexp_extract("path", pattern, 1).alias("name"),
            F.regexp_extract("path", pattern, 2).alias("year"),
            F.regexp_extract("path", pattern, 3).alias("month"),
        )
        .where(F.col("name") != "")
        .distinct()
        .collect()
    )
    out: dict[str, set[tuple[int, int]]] = {}
    for r in rows:
        out.setdefault(r["name"], set()).add((int(r["year"]), int(r["month"])))
    return out


def typed_from_records(records: DataFrame, name: str) -> DataFrame:
    """Typed rows of one dataset from scanned records with year and month.

    Null tokens are replaced in the whole record at once. A test for each column makes
    Spark's generated code so long that the JVM interprets it instead of compiling it.
    """
    ds = BY_NAME[name.rstrip("0123456789")]
    raw = records.select(F.transform("fields", lambda text: null_if_token(text)).alias("fields"), "year", "month").select(
        *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(ds.column_names)], "year", "month"
    )
    return type_records(raw, ds.table, strict=True, tokens=False)


def _write_empty_month(spark: SparkSession, store_dir: str, archive) -> None:
    """Put a file without rows in place of an archive's month."""
    schema = BY_NAME[archive["dataset"]].schema(with_period=False)
    month = f"{store_dir}/{archive['name']}/year={archive['year']}/month={archive['month']}"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(month)


@dataclass
class ArchiveOutcome:
    path: str | None
    name: str
    dataset: str
    year: int
    month: int
    status: str
    rows: int | None


def ingest_archives(
    spark: SparkSession,
    archives: DataFrame,
    store_dir: str,
    months: list[tuple[int, int]] | None = None,
    default_names: tuple[str, ...] = DEFAULT_ARCHIVE_NAMES,
    reload: bool = False,
    write_threads: int = 16,
) -> DataFrame:
    """Load landed archives into ``<store_dir>/<Name>/year=Y/month=M``.

    ``archives`` holds ``path`` and either ``content`` (the ZIP bytes) or
    nothing else (archives are then opened by path). ``months`` limits the
    load to those (year, month) pairs; by default every month found in the
    paths is loaded. ``reload`` also loads archives whose month is stored, and
    replaces that month. Returns one status row per archive plus ``missing`` rows
    for default names absent in a loaded month (STATUS_SCHEMA).
    """
    arch = with_archive_fields(archives).where(F.col("name").isNotNull())
    if months is not None:
        wanted = F.lit(False)
        for y, m in months:
            wanted = wanted | ((F.col("year") == y) & (F.col("month") == m))
        arch = arch.where(wanted)
    listing = arch.select("path", "name", "dataset", "year", "month").collect()
    month_set = sorted({(r["year"], r["month"]) for r in listing} | set(months or []))

    outcomes: list[ArchiveOutcome] = []
    stored = {} if reload else loaded_months(spark, store_dir)
    to_load = []
    brought = set()
    for r in sorted(listing, key=lambda r: r["path"]):
        place = (r["name"], r["year"], r["month"])
        if place in brought or (r["year"], r["month"]) in stored.get(r["name"], set()):
            outcomes.append(ArchiveOutcome(r["path"], r["name"], r["dataset"], r["year"], r["month"], "skipped", None))
            continue
        brought.add(place)
        if r["dataset"] not in BY_NAME:
            outcomes.append(ArchiveOutcome(r["path"], r["name"], r["dataset"], r["year"], r["month"], "failed", None))
        else:
            to_load.append(r)

    if to_load:
        paths = [r["path"] for r in to_load]
        src = arch.where(F.col("path").isin(paths))
        # One scan, written once to a staging table in the shared folder:
        # validation and the writes read it back, and the lineage is cut.
        staging = run_folder(spark, "scan")
        scan_zip_records(src).write.parquet(staging)
        scanned = spark.read.parquet(staging)
        meta = src.select("path", "name", "dataset", "year", "month")
        checks = record_checks(scanned, meta)
        summary = {
            r["path"]: r
            for r in checks.groupBy("path").agg(
                F.count(F.lit(1)).alias("records"),
                F.count("surplus").alias("surplus"),
                F.count("bad_capital").alias("bad_capital"),
            ).collect()
        }
        unreadable = {
            r["path"] for r in scanned.where((F.col("record_no") == 0) & F.col("error").isNotNull()).collect()
        }
        good: dict[str, list] = {}
        for r in to_load:
            s = summary.get(r["path"])
            if r["path"] in unreadable or (s is not None and (s["surplus"] > 0 or s["bad_capital"] > 0)):
                outcomes.append(ArchiveOutcome(r["path"], r["name"], r["dataset"], r["year"], r["month"], "failed", None))
            else:
                good.setdefault(r["name"], []).append(r)
                outcomes.append(
                    ArchiveOutcome(
                        r["path"], r["name"], r["dataset"], r["year"], r["month"], "loaded", 0 if s is None else s["records"]
                    )
                )
        records = scanned.where(F.col("record_no") > 0).join(F.broadcast(meta), "path")

        def written(name: str) -> bool:
            rows = good[name]
            part = records.where(F.col("path").isin([r["path"] for r in rows]))
            try:
                write_partitioned(typed_from_records(part, name), f"{store_dir}/{name}")
                for r in rows:
                    if r["path"] not in summary:
                        _write_empty_month(spark, store_dir, r)
            except Exception:
                log.exception("%s could not be written", name)
                return False
            return True

        names = sorted(good)
        with ThreadPoolExecutor(max_workers=max(1, write_threads)) as pool:
            unwritten = {n for n, done in zip(names, pool.map(written, names), strict=True) if not done}
        for o in outcomes:
            if o.status == "loaded" and o.name in unwritten:
                o.status, o.rows = "failed", None
        if reload:
            old = loaded_months(spark, store_dir)
            lost = {o.path for o in outcomes if o.status == "failed" and o.name not in unwritten}
            for r in to_load:
                if r["path"] in lost and (r["year"], r["month"]) in old.get(r["name"], set()):
                    _write_empty_month(spark, store_dir, r)

    present = {(o.name, o.year, o.month) for o in outcomes}
    for y, m in month_set:
        for name in default_names:
            if (name, y, m) not in present:
                outcomes.append(ArchiveOutcome(None, name, name.rstrip("0123456789"), y, m, "missing", None))
    return spark.createDataFrame(
        [(o.path, o.name, o.dataset, o.year, o.month, o.status, o.rows) for o in outcomes], STATUS_SCHEMA
    )

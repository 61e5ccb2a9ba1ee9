"""The landing folder as a stream: load each new archive once.

Archives land as ``<landing>/<YYYY>-<MM>/<Name>.zip`` (by atomic rename).
A Structured Streaming file source lists them; its checkpoint records which
files were seen, so a stopped and restarted stream resumes where it left off.
Each micro-batch runs the monthly load on its new archives
(cadastral.operators.ingest) and appends their statuses to a status table.

Guarantees:

* the source's ``maxFileAge`` is raised to cover any history, so a month
  delivered late with an old file time is still picked up;
* an archive is loaded or failed once per content (path, length and file
  time): a replayed batch skips archives the status table already settled;
* a batch in which an archive failed ends with an error after every archive
  of the batch was tried and the statuses were written, so the scheduler
  sees the failure; the retried batch settles without redoing any work;
* an archive replaced at its path counts as new content: the file source does not
  report it again, so each run of ``load_landing`` ends with the files of the
  folder that the status table does not know yet. It replaces the stored month.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException, StreamingQueryException

from cadastral.operators.ingest import STATUS_SCHEMA, ingest_archives
from cadastral.sources.archives import list_files

STATUS_COLUMNS = [f.name for f in STATUS_SCHEMA.fields]
#: Stands for the batch number of archives that were replaced at their path.
REPLACED = -1
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class ArchivesFailed(RuntimeError):
    """A micro-batch held archives that failed to load."""


def _settled(spark: SparkSession, status_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(status_dir)
    except AnalysisException:
        return None


def _process_batch(spark: SparkSession, store_dir: str, status_dir: str):
    def run(batch: DataFrame, epoch_id: int) -> None:
        files = batch.select("path", "modificationTime", "length")
        settled = _settled(spark, status_dir)
        if settled is not None:
            files = files.join(
                settled.select("path", F.col("file_time").alias("modificationTime"), F.col("file_length").alias("length")),
                ["path", "modificationTime", "length"],
                "left_anti",
            )
        if files.isEmpty():
            return
        statuses = ingest_archives(spark, files.select("path"), store_dir, months=None, default_names=(), reload=True)
        out = statuses.join(files, "path").select(
            *STATUS_COLUMNS,
            F.col("modificationTime").alias("file_time"),
            F.col("length").alias("file_length"),
            F.lit(epoch_id).cast("long").alias("epoch"),
            F.current_timestamp().alias("settled_at"),
        )
        out.write.mode("append").parquet(status_dir)
        failed = spark.read.parquet(status_dir).where(
            (F.col("epoch") == epoch_id) & (F.col("status") == "failed")
        )
        if not failed.isEmpty():
            raise ArchivesFailed(f"archives failed in batch {epoch_id}; see {status_dir}")

    return run


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    status_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the landing stream; returns the StreamingQuery."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir).select("path", "modificationTime", "length")
    writer = files.writeStream.foreachBatch(_process_batch(spark, store_dir, status_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def archive_statuses(spark: SparkSession, status_dir: str) -> DataFrame:
    """The last status of every archive path the stream settled."""
    settled = _settled(spark, status_dir)
    if settled is None:
        return spark.createDataFrame([], STATUS_SCHEMA)
    w = Window.partitionBy("path").orderBy(F.col("settled_at").desc(), F.col("epoch").desc())
    return settled.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(*STATUS_COLUMNS)


def load_landing(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    status_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream until it has consumed everything landed, as a scheduled
    run does: a failed batch is retried (it then settles without redoing
    work) for as long as runs settle archives that were open before. Archives
    replaced since their last run follow. Returns the last status per archive."""
    settled = archive_statuses(spark, status_dir).count()
    while True:
        query = start_landing_stream(
            spark, landing_dir, store_dir, checkpoint_dir, status_dir, True, max_files_per_trigger
        )
        try:
            query.awaitTermination()
            break
        except StreamingQueryException:
            before, settled = settled, archive_statuses(spark, status_dir).count()
            if settled == before:
                raise
    files = list_files(spark, landing_dir, "*.zip")
    with suppress(ArchivesFailed):  # their statuses tell
        _process_batch(spark, store_dir, status_dir)(files, REPLACED)
    return archive_statuses(spark, status_dir)

"""A content-addressed archive of web records.

The archive keeps every distinct payload once, under its digest, and the exact
WARC header block of every record apart from it. A record is rebuilt by joining
its header with its payload: header, blank line, payload, two line ends, byte for
byte as a WARC 1.1 file would hold it. Of the records with one payload, the one
with the largest id is the ``response``; the others are ``revisit`` records that
point to it. Their headers still name the payload, so every original page can be
rebuilt too.

Layout below the archive folder: ``headers/record_type=.../`` (one row per
record) and ``payloads/`` (digest and bytes). Payloads never pass through a
shuffle unless revisits are so many that Spark cannot broadcast their ids, and a
group of copies of any size is reduced to one id before it is moved.

Edge cases: a NULL payload is an empty one; a NULL url leaves out the
WARC-Target-URI line. Rows that repeat an id with the same payload repeat the
same record; each is kept. A record without an id sorts below all others. No rows give an
archive without records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.words import materialized, table
from cadastral.workspace import run_folder

LINE = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digest: Column) -> Column:
    """A SHA-1 given in hex as upper-case base 32, as WARC headers write it: 32 groups of 5 bits."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 2), 20, "0") for i in range(8)])
    places = [F.conv(F.substring(bits, 1 + 5 * i, 5), 2, 10).cast("int") + 1 for i in range(32)]
    return F.concat(*[F.substring(F.lit(BASE32), place, F.lit(1)) for place in places])


def _header(record: Column, target: Column) -> Column:
    """The header block of a record, without the blank line that ends it."""
    revisit = record["record_type"] == "revisit"
    utc = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record["record_type"]),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(record["page_id"].cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), record["payload_digest"]),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), record["refers_to"].cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(record["payload_bytes"]).cast("string")),
    ]
    return F.concat_ws(LINE, *lines)


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write every row of ``pages`` as a record of the archive at ``folder``, which must be new."""
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), content.alias("payload"))
    # Two digests: SHA-256 identifies a payload in the store, SHA-1 is the one WARC headers carry.
    named = rows.withColumn("content_key", F.sha2("payload", 256))
    records = named.select(
        "page_id",
        "url",
        "content_key",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    latest = records.groupBy("content_key").agg(F.max("page_id").alias("latest"))
    typed = records.join(latest, "content_key").select(
        "*",
        F.when(F.col("page_id").eqNullSafe(F.col("latest")), "response").otherwise("revisit").alias("record_type"),
    )
    fields = typed.select(
        "page_id",
        "url",
        "content_key",
        "payload_bytes",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("latest")).alias("refers_to"),
        F.col("sha1"),
    )
    digest = base32(F.col("sha1"))
    record = F.struct("page_id", "payload_bytes", "record_type", "refers_to", digest.alias("payload_digest"))
    headers = fields.select("content_key", record.alias("record"), "url").select(
        "content_key", "record.*", _header(F.col("record"), F.col("url")).alias("header")
    )
    # Without rows there are no partitions, and no file would tell the columns.
    writer = headers.write if pages.isEmpty() else headers.write.partitionBy("record_type")
    writer.parquet(f"{folder}/headers")
    _write_payloads(named.select("page_id", "content_key", "payload"), folder)


def _write_payloads(named: DataFrame, folder: str) -> None:
    """Store the payload of each response once."""
    headers = named.sparkSession.read.parquet(f"{folder}/headers")
    revisits = headers.where(F.col("record_type") == "revisit").select("page_id", "content_key")
    responses = headers.where(F.col("record_type") == "response")
    # Ids that repeat with the same payload give several responses; their payload is stored once as well.
    repeated = materialized(
        responses.groupBy("page_id", "content_key").count().where("count > 1").select("page_id", "content_key")
    )

    def same(right: DataFrame) -> Column:
        return (named["content_key"] == right["content_key"]) & named["page_id"].eqNullSafe(right["page_id"])

    if repeated.isEmpty():
        once = named.join(revisits, same(revisits), "left_anti")
    else:
        others = revisits.unionByName(repeated)
        again = named.join(repeated, same(repeated), "left_semi").dropDuplicates(["content_key"])
        once = named.join(others, same(others), "left_anti").unionByName(again)
    once.select("content_key", "payload").write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: its header fields, ``header``, its page's ``payload`` and ``intact``.

    ``intact`` tells whether the stored bytes still have the digest they are filed under.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    checked = payloads.select(
        "content_key", "payload", (F.sha2("payload", 256) == F.col("content_key")).alias("intact")
    )
    return spark.read.parquet(f"{folder}/headers").join(checked, "content_key", "left")


def warc_bytes(records: DataFrame) -> DataFrame:
    """``records`` of read_archive with ``warc``: the record's bytes in a WARC file."""
    end = F.lit(LINE + LINE).cast("binary")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.withColumn("warc", F.concat(F.col("header").cast("binary"), end, body, end))


def header_field(warc: Column, name: str, pattern: str) -> Column:
    """The part of a header line that the pattern's group matches, read from a record's bytes; NULL without such a line."""
    header = F.concat(F.substring_index(warc.cast("string"), LINE + LINE, 1), F.lit(LINE))
    found = F.regexp_extract(header, f"{LINE}{name}: {pattern}{LINE}", 1)
    return F.when(found != "", found)


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in a new folder of the shared store and report what the rebuilt records say."""
    folder = run_folder(spark, "warc")
    pages = table(spark, source_dir, "pages")
    write_archive(pages, folder)
    warc = F.col("warc")
    return warc_bytes(read_archive(spark, folder)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        header_field(warc, "WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
        header_field(warc, "WARC-Type", "([a-z]+)").alias("record_type"),
        header_field(warc, "WARC-Refers-To", "<urn:page:([^>]*)>").cast(dict(pages.dtypes)["page_id"]).alias("refers_to"),
        "intact",
    )

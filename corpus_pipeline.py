"""Turn a table of raw documents into encoded training texts.

Five stages, each a function of (spark, docs, sf_dir): ``docs`` is what the stage
before has kept, ``sf_dir`` the folder with the reference tables (labels and
benchmark). Every stage but the last returns the columns it got.

1. quality: leave out texts that the quality classifier rejects;
2. near_duplicates: keep one text of each group of near copies;
3. decontamination: leave out texts that hold benchmark passages;
4. secrets: replace credentials that look live with a mark;
5. encoding: SentencePiece ids of every text.

Every row is judged by its text, not by its id, so rows without an id and different
texts under one id pass through all stages like any other row. Of texts that are
equal, stage 2 leaves one; texts without words are no copies of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.decontamination import contaminated_texts
from cadastral.llm.near_duplicates import near_duplicates
from cadastral.llm.piece_codec import MODEL_FILE, encode_documents
from cadastral.llm.quality_classifier import learn_quality
from cadastral.llm.quality_rules import ratios
from cadastral.llm.secret_scan import redact, scan_secrets
from cadastral.llm.text_statistics import with_text_statistics
from cadastral.llm.words import materialized, table, text_key
from cadastral.workspace import run_folder


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has none of the keys in the column text_key."""
    return docs.join(keys.select(F.col("text_key").alias("__left_out")), text_key(F.col("text")) == F.col("__left_out"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    measured = materialized(with_text_statistics(texts).withColumns(ratios()).select("doc_id", "text_key", *ratios()))
    score = learn_quality(measured, table(spark, sf_dir, "labels")).score()
    return _without(docs, materialized(measured.where(score < 0.5).select("text_key").distinct()))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of each group; equal ids are told apart by their text, then by their other columns."""
    found = near_duplicates(docs, shingle_words=5, percent=80)
    groups = materialized(found.where("group_key IS NOT NULL").select("text_key", "group_key").distinct())
    others = [F.col(f"`{c}`").cast("string") for c in docs.columns if c not in ("doc_id", "text")]
    key = F.unhex(text_key(F.col("text")))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key.alias("text_key"), F.xxhash64(F.lit(0), *others).alias("others"))
    rows = docs.select(place.alias("place")).groupBy("place").agg(F.count("*").alias("copies"))
    first = (
        rows.join(groups, F.col("place.text_key") == F.col("text_key"))
        .groupBy("group_key")
        .agg(F.min(F.struct("place", "copies")).alias("first"))
        .select("group_key", F.col("first.place").alias("__first"), F.col("first.copies").alias("__copies"))
    )
    placed = materialized(groups.withColumnRenamed("text_key", "__key").join(first, "group_key"))
    kept = docs.join(placed, key == F.col("__key"), "left").where(F.col("__first").isNull() | (F.col("__first") == place))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if placed.where("__copies > 1").isEmpty():
        return kept.select(*columns)
    # Rows that are equal in all columns share a place, so one of them is left here.
    single = kept.where("__copies IS NULL OR __copies = 1").select(*columns)
    return single.unionByName(kept.where("__copies > 1").dropDuplicates(["group_key"]).select(*columns))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    texts = docs.select(text_key(F.col("text")).alias("text_key"), "text")
    return _without(docs, materialized(contaminated_texts(texts, table(spark, sf_dir, "benchmark")).select("text_key")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = scan_secrets(docs.withColumn("__text_key", text_key(F.col("text"))), doc_id="__text_key")
    live = found.where(F.exists("spans", lambda s: s["live"])).dropDuplicates(["doc_id"])
    spans = materialized(live.select(F.col("doc_id").alias("__holder"), F.col("spans").alias("__spans")))
    marked = docs.join(spans, text_key(F.col("text")) == F.col("__holder"), "left")
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("__spans")))
    return marked.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written as Parquet and read again."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

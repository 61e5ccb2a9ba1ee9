"""Find the best documents for each query text with NRA (no random access).

Scores follow BM25 in whole numbers: a term's contribution (impact) grows with its
rarity and its occurrences and shrinks with the document's length.

1. The documents are read once. What stays of each is its length and how often it
   holds each term of the queries.
2. These counts are turned into posting lists, sorted by impact, for a chunk of documents
   at a time. All lists of a query are read from the top down, a further piece in each
   round. What was read of a document is the lower end of its score; its upper
   end adds, for each list where it has not turned up, the impact at which reading stands.
3. Reading goes on while any document whose upper end reaches the best ``top`` lower
   ends still has an open interval. Then membership, ties and scores are all final.
4. The best of all chunks are merged. A chunk starts from the score that the ones before
   it in the same task have reached.

Nothing is cut before its score is known to be too low, so the result is exact. The
queries are handled in blocks of about BLOCK_TERMS terms, which every task holds; the
documents are never shuffled.

Edge cases: terms are runs of letters, digits and characters beyond ASCII, compared
with A-Z in lower case. A NULL text, or one without terms, is no document and, as a
query, finds nothing. Queries that share an id are one query with the terms of all.
Repeated document rows each have a rank of their own. Equal scores rank by ascending id,
NULL first. A very long text needs memory for its own words only.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastral.llm.words import LOWER, UPPER, materialized, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP = 50
#: Terms of the queries that are handled together.
BLOCK_TERMS = 1 << 20
#: Postings of one chunk of documents.
CHUNK_POSTINGS = 1 << 20
#: Postings of each list that the first round reads; every further round reads GROWTH times as far.
FIRST_READ = 256
GROWTH = 4

#: What separates terms becomes a space, and A-Z lower-case.
_SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode())
)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_SEPARATED).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a document's score; ``total`` is the number of terms in all documents."""
    relative = 100 - 50 + (50 * lengths * documents) // total
    return weights * ((1_000_000_000 * counts) // (1000 * counts + 20 * relative))


def _term_lister(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = [sorted(set(terms(t))) for t in b.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.binary()))], names=["item_id", "terms"])


def _indexer(vocabulary: dict[bytes, int]) -> Callable:
    """Per document with terms: its length and the (number, count) of each term in the vocabulary."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, lengths, numbers, counts = [], [], [], []
            for i, text in enumerate(b.column(1)):
                words = terms(text.as_py())
                if words:
                    held = [(vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary]
                    rows.append(i)
                    lengths.append(len(words))
                    numbers.append([t for t, _ in held])
                    counts.append([n for _, n in held])
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(lengths, pa.int64()),
                    pa.array(numbers, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_terms", "terms", "counts"],
            )

    return index


def resolve(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, top: int, reached: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all that can be among the best ``top`` and score at least ``reached``.

    ``lists`` has (documents, impacts) for each term, by falling impact; documents are
    numbers below ``documents``.
    """
    lower = np.zeros(documents, np.int64)
    seen = np.zeros((len(lists), documents), bool)
    begin, end = 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists), np.int64)
        for k, (docs, values) in enumerate(lists):
            read = docs[begin:end]
            lower[read] += values[begin:end]
            seen[k, read] = True
            if end < len(docs):
                ahead[k] = values[end - 1]
        upper = lower + ahead.sum() - ahead @ seen
        enough = np.partition(lower, documents - top)[documents - top] if documents > top else 0
        hopeful = upper >= max(enough, reached, 1)
        if not (hopeful & (upper > lower)).any():
            found = np.flatnonzero(hopeful)
            return found, lower[found]
        begin, end = end, end * GROWTH


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about CHUNK_POSTINGS; one document is never split."""
    ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_POSTINGS, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _posting_lists(chunk: pa.RecordBatch, weights: np.ndarray, documents: int, total: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    held = pc.list_value_length(chunk.column("terms")).to_numpy()
    docs = np.repeat(np.arange(len(held)), held)
    numbers = chunk.column("terms").flatten().to_numpy()
    lengths = np.repeat(chunk.column("n_terms").to_numpy(), held)
    values = impacts(weights[numbers], chunk.column("counts").flatten().to_numpy(), lengths, documents, total)
    order = np.lexsort((-values, numbers))
    docs, values = docs[order], values[order]
    present, starts = np.unique(numbers[order], return_index=True)
    return {t: (docs[a:b], values[a:b]) for t, a, b in zip(present.tolist(), starts, [*starts, len(docs)][1:], strict=True)}


def _searcher(queries: list[list[int]], weights: np.ndarray, documents: int, total: int, top: int) -> Callable:
    """The best documents of a partition for every query, as (query, doc_id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, kind = defaultdict(list), None
        for chunk in (c for b in batches for c in _chunks(b)):
            kind = chunk.schema.field("doc_id").type
            lists, ids = _posting_lists(chunk, weights, documents, total), chunk.column("doc_id")
            for q, wanted in enumerate(queries):
                own = [lists[t] for t in wanted if t in lists]
                if own:
                    reached = -best[q][-1][0] if len(best[q]) == top else 0
                    found, scores = resolve(own, len(ids), top, reached)
                    named = zip((-scores).tolist(), ids.take(pa.array(found)).to_pylist(), strict=True)
                    best[q] = sorted(best[q] + [(s, i is not None, i) for s, i in named], key=_rank)[:top]
        rows = [(q, i, -s) for q, held in best.items() for s, _, i in held]
        if rows:
            numbers, ids, scores = zip(*rows, strict=True)
            columns = [pa.array(numbers, pa.int32()), pa.array(ids, kind), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return search


def _rank(entry: tuple) -> tuple:
    """Sort by falling score, then id; a missing id comes first and is not compared."""
    return entry if entry[1] else entry[:2]


def _search_block(documents: DataFrame, queries: list[tuple[object, list[bytes]]], item_kind: str, top: int) -> DataFrame:
    spark, kind = documents.sparkSession, dict(documents.dtypes)["doc_id"]
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, held in queries for t in held}))}
    index = materialized(
        documents.mapInArrow(_indexer(vocabulary), f"doc_id {kind}, n_terms bigint, terms array<int>, counts array<bigint>")
    )
    count, total = index.agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(count, holding.get(t, 0)) for t in range(len(vocabulary))], np.int64)
    numbered = [[vocabulary[t] for t in held] for _, held in queries]
    found = index.mapInArrow(_searcher(numbered, weights, count, total, top), f"query int, doc_id {kind}, score bigint")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query int, item_id {item_kind}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(
    documents: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents with a score above 0 for each item."""
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(items.dtypes)[item_id]
    listed = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).mapInArrow(
        _term_lister, f"item_id {kind}, terms array<binary>"
    )
    wanted = materialized(
        listed.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)
    )
    n_terms = wanted.agg(F.sum(F.size("terms").cast("long"))).first()[0] or 0
    blocks = max(1, -(-n_terms // BLOCK_TERMS))
    found = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        ranked = _search_block(docs, [(r["item_id"], [bytes(t) for t in r["terms"]]) for r in rows], kind, top)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return ranked_search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))

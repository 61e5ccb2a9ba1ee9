"""Group near-duplicate texts with b-bit MinHash.

A text is its set of distinct word shingles. Texts with the same set form one
class, whatever their number, and only one text of a class goes on. It gets HASHES
minimum hashes. BANDS bands of several full minima generate candidates: texts that
agree on a whole band share a bucket. For the comparison, only the low bits of every
minimum are kept and packed, BITS each; equal packed minima, counted with bit operations
and corrected for chance collisions, estimate the similarity.

Pairs never leave the task that compares them:

1. the task that holds a bucket compares its members by their packed minima and
   gives out one link for each member that a chain of likely pairs ties to another one.
   The links' connected components are the clusters;
2. every full set is sent to the task of its cluster, which confirms likely pairs and
   again gives out one link for each member tied to another one.

So there are fewer links than texts in a bucket or cluster, whatever its number of pairs.
Members that are tied already are not compared again. A bucket or cluster that is too
large for one task is dealt into blocks, and each pair of blocks has a task of its own; no
pair is left out. The chance that two texts at the limit share no bucket is below 1 in
10,000 (see ``miss_rate``).

Edge cases: words are separated by ASCII white space and compared with A-Z in
lower case. A text with fewer words than a shingle is one shingle as a whole. A
NULL text or one without words has an empty set and is linked with nothing. Rows
that share an id are each judged by their own text. A row without an id keeps its
class, but is never the one its class is named after. A very long text is one
member of its cluster's task, which holds 8 bytes for each of its shingles.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.words import materialized, table, text_key
from cadastral.operators.graph import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHES = 128
BITS = 4
BANDS = 25
ROWS_PER_BAND = 5
#: 64-bit words that hold the low bits of all minima.
SIGNATURE_WORDS = HASHES * BITS // 64
#: Texts in one block of a bucket or cluster, and their shingles (8 bytes each).
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 1 << 20
#: Texts handled at a time in a Python worker, by their bytes.
CHUNK_BYTES = 2 << 20


def miss_rate(similarity: float) -> float:
    """The chance that two texts of this similarity share no bucket."""
    return (1 - similarity**ROWS_PER_BAND) ** BANDS


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    import xxhash

    known: dict[bytes, int] = {}
    out = []
    for text in texts:
        words = text.lower().split()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = min(size, len(h))
        total = np.full(len(h) - n + 1 if n else 0, n, np.uint64)
        for i in range(n):
            total = _mix(total + h[i : len(h) - n + 1 + i])
        out.append(np.unique(total))
    return out


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of HASHES minima for each set; no set may be empty."""
    every = np.concatenate(sets)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    factors = _mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(sets), HASHES), np.uint64)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(every * factor, begins)
    return _mix(out)


def _packed(minima: np.ndarray) -> np.ndarray:
    """The low BITS of every minimum as bit planes: first the lowest bits of all minima, 64 to a word."""
    planes = np.stack([minima >> np.uint64(k) & np.uint64(1) for k in range(BITS)], axis=1)
    bits = planes.reshape(len(minima), SIGNATURE_WORDS, 64) << np.arange(64, dtype=np.uint64)
    return np.bitwise_or.reduce(bits, axis=2).view(np.int64)


def _bands(minima: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    rows = minima[:, : BANDS * ROWS_PER_BAND].reshape(len(minima), BANDS, ROWS_PER_BAND)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :]
    for r in range(ROWS_PER_BAND):
        keys = _mix(keys + rows[:, :, r])
    return keys.view(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of (id, text) rows of about CHUNK_BYTES; one text is never split."""
    texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
    start, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= CHUNK_BYTES or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, held = i + 1, 0


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), kind), values.shape[1]).cast(pa.list_(kind))


def _sketcher(size: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for rows, texts in (c for b in batches for c in _chunks(b)):
            sets = shingle_sets(texts, size)
            full = np.array([i for i, s in enumerate(sets) if len(s)], int)
            signature = np.zeros((len(sets), SIGNATURE_WORDS), np.int64)
            bands = np.zeros((len(sets), BANDS), np.int64)
            if len(full):
                minima = _minima([sets[i] for i in full])
                signature[full], bands[full] = _packed(minima), _bands(minima)
            same = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(2),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(same, pa.binary()),
                    _lists(signature, pa.int64()),
                    _lists(bands, pa.int64()),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_key", "signature", "bands"],
            )

    return sketch


def tied(n: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(first, member) for each of ``n`` members that a chain of matches ties to an earlier one.

    ``matches(i, others)`` tells which of the others match member i. Members that are
    tied already are not compared with each other.
    """
    first, left = np.arange(n), np.arange(n)
    while len(left) > 1:
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            hit = matches(queue.pop(), left)
            first[left[hit]] = start
            queue.extend(left[hit])
            left = left[~hit]
    members = np.flatnonzero(first != np.arange(n))
    return first[members], members


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Where the groups of sorted rows begin."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for k in keys:
        column = rows.column(k).combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that end where a group does, and where their groups begin."""
    held = None
    for b in batches:
        rows = pa.Table.from_batches([b])
        held = rows if held is None else pa.concat_tables([held, rows])
        starts = _starts(held, keys)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]).combine_chunks(), starts[:-1]
            held = held.slice(starts[-1])
    if held is not None and len(held):
        yield held.combine_chunks(), np.zeros(1, int)


def _links(rows: pa.Table, first: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
    nodes = rows.column("node").combine_chunks()
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(first)), nodes.take(pa.array(members))], names=["src", "dst"])


def _most_differing(percent: int) -> int:
    """How many packed minima of a similar pair may differ, four standard errors aside.

    Equal minima also occur by chance, once in 2**BITS, which raises the expected
    share of equal ones.
    """
    chance = 1 / 2**BITS
    expected = percent / 100 * (1 - chance) + chance
    return int(HASHES * (1 - expected + 4 * (expected * (1 - expected) / HASHES) ** 0.5))


def _likely_linker(percent: int) -> Callable:
    """Links between the members of each bucket whose packed minima allow the similarity."""
    most = _most_differing(percent)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_groups(batches, ["bucket", "low", "high"]):
            signature = rows.column("signature").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITS, HASHES // 64)
            sizes = rows.column("n_shingles").to_numpy()

            def alike(a, b, signature=signature, sizes=sizes):
                # Minima differ where any of their low bits do.
                unlike = np.bitwise_or.reduce(signature[a] ^ signature[b], axis=1)
                near = np.bitwise_count(unlike).sum(axis=1, dtype=np.int64) <= most
                return near & (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))

            # Nearly all buckets are settled by comparing each member with the first one.
            held = np.diff([*starts, len(rows)])
            heads, every = np.repeat(starts, held), np.arange(len(rows))
            near = alike(every, heads)
            direct = np.flatnonzero(near & (every != heads))
            yield _links(rows, heads[direct], direct)
            apart = np.add.reduceat(~near, starts)
            for group in np.flatnonzero((apart > 0) & (held > 2)):
                at = starts[group]
                first, members = tied(held[group], lambda i, others, at=at: alike(at + i, at + others))
                yield _links(rows, at + first, at + members)

    return link


def _shared_shingles(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """A function that counts the shingles that one of the sets shares with each of them."""
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(numbers, kind="stable")]
    ends = np.cumsum(np.bincount(numbers))
    begins, own_ends = ends - np.bincount(numbers), np.cumsum(sizes)

    def count(i: int) -> np.ndarray:
        own = numbers[own_ends[i] - sizes[i] : own_ends[i]]
        many = ends[own] - begins[own]
        places = np.repeat(begins[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.bincount(holders[places], minlength=len(sets))

    return count


def _confirmer(size: int, percent: int) -> Callable:
    """Links between the texts of each cluster whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_groups(batches, ["cluster", "low", "high"]):
            for at, end in zip(starts, [*starts[1:], len(rows)], strict=True):
                group = rows.slice(at, end - at)
                sets = shingle_sets([t or b"" for t in group.column("text").cast(pa.binary()).to_pylist()], size)
                sizes, shared = np.array([len(s) for s in sets]), _shared_shingles(sets)

                def similar(i, others, sizes=sizes, shared=shared):
                    both = shared(i)[others]
                    return 100 * both >= percent * (sizes[i] + sizes[others] - both)

                yield _links(group, *tied(len(sets), similar))

    return confirm


def _dealt(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """The rows sorted by (group, low, high), each group whole or as every pair of its blocks."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    paired = rows.withColumn("blocks", blocks.cast("int")).withColumn("own", own).withColumn("other", F.explode(others))
    placed = paired.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "own", "other")
    return placed.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", "node")


def _components(links: DataFrame) -> DataFrame:
    return materialized(connected_components(links))


def text_groups(texts: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(set_key, component) for every class of equal sets; linked classes share a component."""
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("text_key").alias("node"))
    leading = sketches.join(classes.withColumnRenamed("node", "text_key"), ["set_key", "text_key"]).dropDuplicates(["text_key"])
    nodes = materialized(leading.select(F.col("text_key").alias("node"), "set_key", "n_shingles", "signature", "bands"))

    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = placed.join(shared, "bucket").join(nodes.select("node", "n_shingles", "signature"), "node")
    likely = _dealt(members, "bucket", F.ceil(F.col("size") / BLOCK_TEXTS)).drop("size")
    clusters = _components(likely.mapInArrow(_likely_linker(percent), "src binary, dst binary"))

    held = clusters.join(nodes.select("node", "n_shingles"), "node").withColumnRenamed("component", "cluster")
    sizes = held.groupBy("cluster").agg(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS).alias("size"))
    placed = materialized(held.join(sizes, "cluster").select("node", "cluster", "size"))
    clustered = texts.select(F.col("text_key").alias("node"), "text").dropDuplicates(["node"]).join(placed, "node")
    sets = _dealt(clustered, "cluster", F.ceil("size")).drop("size")
    parts = _components(sets.mapInArrow(_confirmer(shingle_words, percent), "src binary, dst binary"))
    return nodes.join(parts, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """(doc_id, text_key, n_shingles, group_key, component_id, kept) for every document row.

    Texts are linked if the shared shingles are at least ``percent`` % of all
    shingles of both. component_id is the smallest id that links reach, and the
    document of that id is the one kept. text_key is the same for equal texts, group_key
    for linked ones, whatever their ids; a text without words has no group_key.
    """
    key = F.unhex(text_key(F.col(text))).alias("text_key")
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), key)
    kind = dict(docs.dtypes)["doc_id"]
    sketches = materialized(
        docs.mapInArrow(
            _sketcher(shingle_words),
            f"doc_id {kind}, text_key binary, n_shingles bigint, set_key binary, signature array<bigint>, bands array<bigint>",
        )
    )
    groups = materialized(text_groups(docs, sketches, shingle_words, percent))
    ids = sketches.groupBy("set_key").agg(F.min("doc_id").alias("least")).join(groups, "set_key")
    names = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(names, "component").select("set_key", F.col("component").alias("group_key"), "component_id")
    return sketches.join(named, "set_key", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        "group_key",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group at 85 % of shared three-word shingles."""
    return near_duplicates(table(spark, source_dir, "documents"), shingle_words=3, percent=85).drop("text_key", "group_key")

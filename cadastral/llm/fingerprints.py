"""Compact fingerprints of texts with one-permutation MinHash.

A text is its set of five-word shingles. Every shingle is hashed once; the highest
bits of the hash name one of BINS bins, and each bin keeps its smallest hash. An
empty bin takes the value of a full one, found by a walk through the bins whose order
depends on the empty bin alone (optimal densification), so similar texts fill
their empty bins alike. Only the low BITS of every bin are stored, packed into 64-bit
words. The share of equal bins, corrected for those that are equal by chance, estimates
how many shingles two texts share.

The fingerprint is a column expression, so it needs no shuffle.

Edge cases: words are separated by ASCII white space and compared in lower case. A
text with fewer words than a shingle is one shingle as a whole. A NULL text or one
without words has an empty fingerprint, which is like other empty ones (1.0) and unlike
all others (0.0). A very long text takes 8 bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.words import ASCII_SPACES, materialized, table, text_key
from cadastral.operators.numbering import numbered

SHINGLE_WORDS = 5
BINS = 128
BITS = 8
#: Steps of a walk that are looked up one by one; later ones are found by comparing all full bins.
PROBES = 8

BINS_PER_WORD = 64 // BITS
#: The part of a hash below the bits that name its bin. A bin's highest value marks it as empty.
VALUE_MASK = (1 << 64 - (BINS - 1).bit_length()) - 1


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingle_hashes(text: Column, size: int) -> Column:
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), ASCII_SPACES.replace(" ", ""), F.lower(text))
    words = F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w))

    # The last words begin no whole shingle, unless the text is shorter than one.
    return _bound(
        words,
        lambda w: F.slice(
            F.transform(w, lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, size)])),
            F.lit(1),
            F.least(F.size(w), F.greatest(F.size(w) - size + 1, F.lit(1))),
        ),
    )


def _bin(value: Column) -> Column:
    return F.shiftright(value, VALUE_MASK.bit_length())


def _minima(hashes: Column) -> Column:
    """The smallest hash of every bin; an empty bin has VALUE_MASK as its value.

    One mark for each bin is sorted in among the hashes, behind all others of its bin.
    The first entry of every bin is then its minimum, or the mark if there is none.
    """
    marks = F.lit([(b << VALUE_MASK.bit_length()) + VALUE_MASK for b in range(-BINS // 2, BINS // 2)])

    def firsts(ordered: Column) -> Column:
        return F.filter(ordered, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(ordered, i - 1))))

    return _bound(F.sort_array(F.concat(hashes, marks)), firsts)


def _full(value: Column) -> Column:
    return value.bitwiseAND(F.lit(VALUE_MASK)) != VALUE_MASK


def _densified(minima: Column) -> Column:
    """The minima, each empty bin filled from the first full bin on its own walk."""

    def filled(bins: Column, full: Column) -> Column:
        def walk(empty: Column) -> Column:
            steps = [F.get(bins, F.pmod(F.xxhash64(empty, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES)]
            ranked = F.transform(full, lambda v: F.struct(F.xxhash64(empty, _bin(v)).alias("rank"), v.alias("value")))
            return F.coalesce(*[F.when(_full(v), v) for v in steps], F.array_min(ranked)["value"])

        # A copied value is mixed with its bin, so that its low bits agree by chance in one bin at a time.
        return F.transform(bins, lambda v, i: F.when(_full(v), v).otherwise(F.xxhash64(walk(i), i)))

    return _bound(minima, lambda bins: _bound(F.filter(bins, _full), lambda full: filled(bins, full)))


def fingerprint(text: Column) -> Column:
    """The packed low bits of a text's bins, as an array of 64-bit words; empty for a text without words."""

    def packed(values: Column) -> Column:
        def word(w: Column) -> Column:
            own = F.slice(values, w * BINS_PER_WORD + 1, BINS_PER_WORD)
            low = F.lit((1 << BITS) - 1).cast("long")
            return F.aggregate(own, F.lit(0).cast("long"), lambda bits, v: F.shiftleft(bits, BITS).bitwiseOR(v.bitwiseAND(low)))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // BINS_PER_WORD - 1)), word)

    none = F.array().cast("array<bigint>")
    hashes = _shingle_hashes(F.coalesce(text, F.lit("")), SHINGLE_WORDS)
    return _bound(hashes, lambda h: F.when(F.size(h) > 0, _bound(_densified(_minima(h)), packed)).otherwise(none))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles (0 to 1) of the texts behind two fingerprints."""
    lowest = F.lit(sum(1 << BITS * i for i in range(BINS_PER_WORD))).cast("long")

    def differing(w: int) -> Column:
        bits = F.get(a, F.lit(w)).bitwiseXOR(F.get(b, F.lit(w)))
        return F.bit_count(reduce(Column.bitwiseOR, [F.shiftrightunsigned(bits, k) for k in range(BITS)]).bitwiseAND(lowest))

    equal = 1 - reduce(Column.__add__, map(differing, range(BINS // BINS_PER_WORD))) / BINS
    by_chance = 1 / 2**BITS
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
        .otherwise(F.greatest((equal - by_chance) / (1 - by_chance), F.lit(0.0)))
    )


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(packed, lambda w: F.lpad(F.hex(w), 16, "0")), "")


def edit_response(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the fingerprint of each text answers to an edit that replaces its second half.

    The documents stand in descending order of their ids, and the first follows the last.
    The last floor(n_chars / 2) characters of each text are replaced by the first as
    many of the next one. Returns (doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, next_fingerprint) for every row. Only the part of a text that its
    neighbour needs is sent on. Rows with the same id and text count as one document
    in the order, and rows without an id come last.
    """
    key = F.struct(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"))
    texts = documents.select(key.alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    own = materialized(texts.select("key", F.length("text").cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint")))
    placed = numbered(own.dropDuplicates(["key"]), F.desc_nulls_last("key.doc_id"), F.asc("key.text_key"))
    last = placed.agg(F.max("position")).first()[0]
    following = placed.select(
        F.when(F.col("position") == 0, last).otherwise(F.col("position") - 1).alias("position"),
        F.col("key").alias("next_key"),
        F.col("fingerprint").alias("next_fingerprint"),
    )
    replaced = F.floor(F.col("n_chars") / 2).cast("int").alias("replaced")
    pairs = materialized(placed.join(following, "position").select("*", F.col("key.doc_id").alias("doc_id"), replaced).drop("position"))
    # Both joins below deal the texts by the same key, so Spark shuffles them once.
    borrowers = pairs.select(F.col("next_key").alias("key"), F.col("key").alias("edited_key"), "replaced")
    endings = (
        texts.join(borrowers, "key")
        .select(F.col("edited_key").alias("key"), F.substring("text", F.lit(1), F.col("replaced")).alias("ending"))
        .dropDuplicates(["key"])
    )
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.col("replaced")).cast("int"))
    edited = texts.join(pairs, "key").join(endings, "key").withColumn("edited", F.concat(kept, "ending"))
    return edited.select(
        "doc_id", "n_chars", "edited", "fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint"
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    found = edit_response(table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )

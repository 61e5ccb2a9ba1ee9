"""Score texts for toxicity with a small convolutional network.

Every word is hashed twice, whole and by its first letters, and looks up an
embedding for each; their sum stands for the word, so unseen forms of a known
stem are recognised. Filters of several widths slide over the words, the
strongest response of each filter in the whole text is kept, and a logistic
layer turns these into a probability. The network is trained in numpy on the
driver, on at most SAMPLE_ROWS labelled texts (a documented bound), chosen by
hash. Its size is fixed, and tasks score whole texts of any length in parts that
overlap by a filter's width.

The score never depends on a text's language, source or id. Besides the score,
``flagged`` applies a threshold of its own for each language, set where
precision and recall balance best on labelled texts of that language.

Edge cases: a NULL text counts as an empty one and gets the score that the
network gives to no words. Without labels of both kinds, every text scores the
share of toxic labels. Labels other than 0 and 1 are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.quality_classifier import held_out
from cadastral.llm.words import hash_sample, materialized, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 6_000
#: Embeddings for whole words, and as many again for their first letters.
BUCKETS = 1 << 15
STEM = 5
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 12
BATCH = 64
RATE = 0.02
PART_WORDS = 1 << 16
PUNCTUATION = b".,;:!?()[]{}\"'*%&$#|-_"


@dataclass
class Network:
    """Embeddings, one block of filters per width, and the output layer."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (width, DIMENSIONS, FILTERS)
    biases: list[np.ndarray]
    output: np.ndarray
    bias: float


def word_buckets(text: bytes, known: dict[bytes, tuple[int, int]]) -> np.ndarray:
    """Two buckets per word: its own and that of its first letters. ``known`` keeps them between texts."""
    words = text.lower().split()
    for w in set(words).difference(known):
        bare = w.strip(PUNCTUATION)
        stem = bare.decode("utf-8", "replace")[:STEM].encode()
        known[w] = (crc32(bare) % BUCKETS, BUCKETS + crc32(stem) % BUCKETS)
    return np.array([known[w] for w in words], np.int32).reshape(-1, 2)


def _responses(net: Network, ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The strongest response of every filter (at least 0), and where it lies (-1: nowhere)."""
    best, places = [], []
    words = net.embedding[ids[:, 0]] + net.embedding[ids[:, 1]]
    for width, filters, bias in zip(WIDTHS, net.filters, net.biases, strict=True):
        n = len(words) - width + 1
        if n <= 0:
            best.append(np.zeros(FILTERS, np.float32))
            places.append(np.full(FILTERS, -1))
            continue
        values = sum(words[i : i + n] @ filters[i] for i in range(width)) + bias
        at = values.argmax(axis=0)
        top = values[at, np.arange(FILTERS)]
        best.append(np.maximum(top, 0))
        places.append(np.where(top > 0, at, -1))
    return np.concatenate(best), places


def score_words(net: Network, ids: np.ndarray) -> float:
    """The probability for one text, read in overlapping parts."""
    step = PART_WORDS - max(WIDTHS) + 1
    parts = [_responses(net, ids[s : s + PART_WORDS])[0] for s in range(0, max(1, len(ids)), step)]
    return float(1 / (1 + np.exp(-(np.maximum.reduce(parts) @ net.output + net.bias))))


def _first_embedding(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Small random values, and in the first dimension how much likelier toxic texts hold the bucket."""
    holds = np.zeros((2, 2 * BUCKETS))
    for ids, y in zip(texts, labels, strict=True):
        holds[int(y), np.unique(ids)] += 1
    totals = np.array([(labels == 0).sum(), (labels == 1).sum()])[:, None]
    odds = np.log((holds[1] + 0.5) / (totals[1] + 1)) - np.log((holds[0] + 0.5) / (totals[0] + 1))
    seen = holds.sum(axis=0) >= 3
    out = rng.normal(0, 0.02, (2 * BUCKETS, DIMENSIONS)).astype(np.float32)
    out[:, 0] = np.where(seen, np.clip(odds, -2, 4) / 4, 0)
    return out


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> Network:
    """Fit the network to bucketed texts and their labels by stochastic gradient steps (Adam)."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, :] += 1.0 / len(f)
    net = Network(
        _first_embedding(texts, labels, rng) if len(labels) else np.zeros((2 * BUCKETS, DIMENSIONS), np.float32),
        filters,
        [np.full(FILTERS, -0.2, np.float32) for _ in WIDTHS],
        np.full(FILTERS * len(WIDTHS), 0.5, np.float32),
        0.0,
    )
    share = float(labels.mean()) if len(labels) else 0.0
    net.bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if not 0 < share < 1:
        net.output[:] = 0
        return net
    small = [*net.filters, *net.biases, net.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in small]
    bias_moment, t = [0.0, 0.0], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            grads, bias_grad, t = [np.zeros_like(p) for p in small], 0.0, t + 1
            for r in rows:
                ids = texts[r]
                pooled, places = _responses(net, ids)
                error = 1 / (1 + np.exp(-(pooled @ net.output + net.bias))) - labels[r]
                grads[-1] += error * pooled
                bias_grad += error
                back = error * net.output
                for w, (width, at) in enumerate(zip(WIDTHS, places, strict=True)):
                    for k in np.flatnonzero(at >= 0):
                        g = back[w * FILTERS + k]
                        pair = ids[at[k] : at[k] + width]
                        words = net.embedding[pair[:, 0]] + net.embedding[pair[:, 1]]
                        grads[w][:, :, k] += g * words
                        grads[len(WIDTHS) + w][k] += g
                        # Embeddings are touched by few texts each: a plain step at once.
                        step = RATE * g * net.filters[w][:, :, k]
                        np.subtract.at(net.embedding, pair[:, 0], step)
                        np.subtract.at(net.embedding, pair[:, 1], step)
            for p, g, (m, v) in zip(small, grads, moments, strict=True):
                g /= len(rows)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-6)
            g = bias_grad / len(rows)
            bias_moment = [bias_moment[0] + 0.1 * (g - bias_moment[0]), bias_moment[1] + 0.001 * (g * g - bias_moment[1])]
            net.bias -= RATE * (bias_moment[0] / (1 - 0.9**t)) / ((bias_moment[1] / (1 - 0.999**t)) ** 0.5 + 1e-6)
    return net


def _scorer(net: Network) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[int, int]] = {}
        for b in batches:
            scores = []
            for value in b.column("text").cast(pa.binary()):
                if len(known) > 500_000:
                    known.clear()
                scores.append(score_words(net, word_buckets(value.as_py() or b"", known)))
            yield pa.RecordBatch.from_arrays([*b.drop_columns(["text"]).columns, pa.array(scores, pa.float64())], names=[*(n for n in b.schema.names if n != "text"), "score"])

    return score


def learn_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Network:
    """Train on at most ``rows`` labelled texts, chosen by hash.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic.
    """
    known = hash_sample(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), F.xxhash64("doc_id"), rows)
    words: dict[bytes, tuple[int, int]] = {}
    texts, marks = [], []
    for r in documents.select("doc_id", "text").join(known, "doc_id").orderBy("doc_id", "text").select("text", "toxic").toLocalIterator():
        texts.append(word_buckets((r.text or "").encode(), words))
        marks.append(r.toxic)
    return train(texts, np.array(marks, float))


def language_thresholds(scored: DataFrame, labels: DataFrame, fallback: float = 0.3) -> DataFrame:
    """(lang, threshold): per language, the score in steps of 0.02 with the best F1 on labelled texts."""
    steps = F.explode(F.transform(F.sequence(F.lit(1), F.lit(49)), lambda i: i / 50))
    hits = (
        scored.join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
        .select("lang", "toxic", "score", steps.alias("threshold"))
        .groupBy("lang", "threshold")
        .agg(
            F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("toxic")).otherwise(0)).alias("right"),
            F.sum(F.when(F.col("score") >= F.col("threshold"), 1).otherwise(0) + F.col("toxic")).alias("either"),
        )
    )
    f1 = F.when(F.col("right") > 0, 2 * F.col("right") / F.col("either")).otherwise(0.0)
    best = F.max(F.struct(f1.alias("f1"), (-F.abs(F.col("threshold") - fallback)).alias("near"), "threshold")).alias("best")
    return hits.groupBy("lang").agg(best).select(
        "lang", F.when(F.col("best.f1") > 0, F.col("best.threshold")).otherwise(fallback).alias("threshold")
    )


def score_toxicity(documents: DataFrame, net: Network) -> DataFrame:
    """``documents`` with its text column replaced by the column score (0 to 1)."""
    rest = [f for f in documents.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "score double"])
    return documents.mapInArrow(_scorer(net), schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score; the labels of every fourth document stay unseen."""
    documents = table(spark, source_dir, "documents").select("doc_id", "lang", "text")
    labels = table(spark, source_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2))
    scored = materialized(score_toxicity(documents, learn_toxicity(documents, labels)))
    thresholds = language_thresholds(scored, labels)
    return scored.join(F.broadcast(thresholds), scored["lang"].eqNullSafe(thresholds["lang"]), "left").select(
        "doc_id",
        held_out(F.col("doc_id"), 4, 2).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
        (F.col("score") >= F.coalesce("threshold", F.lit(0.3))).alias("flagged"),
    )

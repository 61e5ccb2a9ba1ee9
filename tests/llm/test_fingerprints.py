"""Fingerprints against the shingles that texts really share."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from cadastral.llm import fingerprints

#: Made up for the tests: NULL, empty, blank, one word, equal texts, extra columns and a long text.
TEXTS = {9: None, 8: "", 7: " \n ", 6: "one", 5: "Two words", 4: "two words", 3: "é" * 11, 2: "a b c d e f", 1: "long text " * 30_000}


def prose(seed, words=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5_000)}" for _ in range(words)]


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def half_replaced(text, following):
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def test_likeness_estimates_the_shared_shingles(spark):
    pairs = []
    for seed, size in enumerate([3, 8, 20, 60, 200, 400, 1_500] * 8):
        own, other = prose(seed, size), prose(-seed - 1, size)
        cut = size * (seed % 5) // 4
        pairs.append((own, own[:cut] + other[cut:]))
    rows = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    found = {r["i"]: r["near"] for r in rows.select("i", near.alias("near")).collect()}
    for i, (a, b) in enumerate(pairs):
        x, y = shingles(a), shingles(b)
        assert abs(found[i] - len(x & y) / len(x | y)) < 0.2, (i, len(a))
    exact = [found[i] for i, (a, b) in enumerate(pairs) if a == b]
    assert exact and set(exact) == {1.0}


def test_edits_and_odd_rows(spark, monkeypatch):
    rows = [(i, t, "own") for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    monkeypatch.setattr(fingerprints, "table", lambda *_: docs)
    found = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, "").collect()}
    assert len(found) == len(TEXTS)
    order = sorted(TEXTS, reverse=True)
    for place, i in enumerate(order):
        text, following = TEXTS[i] or "", TEXTS[order[(place + 1) % len(order)]] or ""
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(half_replaced(text, following).encode()).hexdigest()
    assert found[9]["fingerprint"] == found[8]["fingerprint"] == found[7]["fingerprint"] == ""
    assert found[9]["near_next"] == 1.0 and found[7]["near_next"] == 0.0
    assert found[5]["fingerprint"] == found[4]["fingerprint"] != ""


def test_repeated_rows_and_no_rows(spark):
    rows = [(None, "no id"), (1, "same row"), (1, "same row"), (1, "same id"), (2, "last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["edited"]) for r in fingerprints.edit_response(docs).collect())
    assert [i for i, _ in found] == [0, 1, 1, 1, 2] and found.count((1, "sameno i")) + found.count((1, "samesame")) >= 2
    assert fingerprints.edit_response(docs.limit(0)).collect() == []

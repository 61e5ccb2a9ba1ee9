"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cadastral.llm import ranked_search

FIND = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall


def held(text):
    return Counter(FIND(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_force(documents, items, top):
    docs = [(i, c, sum(c.values())) for i, c in ((i, held(t)) for i, t in documents) if c]
    n, total = len(docs), sum(size for *_, size in docs)
    holding, queries = Counter(t for _, c, _ in docs for t in c), {}
    for item, text in items:
        queries.setdefault(item, set()).update(held(text))
    for item, wanted in queries.items():
        scores = []
        for i, counts, size in docs:
            m = 50 + 50 * size * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in wanted & counts.keys()
            )
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        for rank, (score, _, _, i) in enumerate(sorted(scores)[:top], 1):
            yield item, rank, i, -score


def corpus():
    """Made up for the tests: words from common to rare, copies that tie, and odd rows."""
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(20_000)]
    texts = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 40, 300])))) for i in range(600)]
    copies = [(1_000 + i, texts[7][1]) for i in range(90)]
    odd = [(2_000, None), (2_001, ""), (2_002, "... !"), (None, texts[7][1]), (2_003, "ÉTÉ w1-W2 " * 20_000), (2_003, "w2")]
    items = [(i, " ".join(draw.choices(words, k=25))) for i in range(12)]
    return texts + copies + odd, [*items, (3, "w2 été"), (50, texts[7][1]), (51, None), (52, "?"), (None, "w3"), (53, "unheard")]


@pytest.mark.parametrize(("first", "chunk", "block"), [(256, 1 << 20, 1 << 20), (2, 500, 60)])
def test_equals_scoring_everything(spark, monkeypatch, first, chunk, block):
    for name, value in (("FIRST_READ", first), ("CHUNK_POSTINGS", chunk), ("BLOCK_TERMS", block)):
        monkeypatch.setattr(ranked_search, name, value)
    documents, items = corpus()
    docs = spark.createDataFrame([(i, t, "own") for i, t in documents], "doc_id long, text string, score string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in ranked_search.ranked_search(docs, queries, top=20).collect()]
    assert sorted(found, key=str) == sorted(brute_force(documents, items, 20), key=str)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = rows.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_search(rows.limit(0), items).collect() == []
    assert ranked_search.ranked_search(rows, items.limit(0)).collect() == []

"""The corpus stages on rows without an id and on different texts under one id."""

from __future__ import annotations

import pytest

import corpus_pipeline

GOOD = "the quick brown fox jumps over lazy dogs while seven {} wizards mix liquid jade by night"
POOR = "### $$$ !!! {} ### $$$ !!! ### $$$ !!!"
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
#: Made up for the test; not a real credential.
TOKEN = "ghp_Zyxwvutsrqponmlkjihg"
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and their texts, and one benchmark passage."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def left(spark, stage, texts, folder):
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], SCHEMA)
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)


def test_quality(spark, folder):
    labelled = [(i, (GOOD if i % 2 else POOR).format(i)) for i in range(400)]
    odd = [(None, POOR.format("x")), (None, GOOD.format("x")), (1000, POOR.format("y")), (1000, GOOD.format("y"))]
    kept = left(spark, corpus_pipeline.good_quality, labelled + odd, folder)
    assert [r for r in kept if r[0] is None or r[0] == 1000] == sorted([odd[1], odd[3]], key=str)


def test_copies(spark, folder):
    texts = [(None, GOOD), (None, GOOD), (1, PASSAGE), (1, "another text"), (2, PASSAGE), (None, None), (None, None)]
    kept = left(spark, corpus_pipeline.one_of_each_group, texts, folder)
    assert sorted(str(t) for _, t in kept) == sorted([GOOD, PASSAGE, "another text", "None", "None"])


def test_the_surviving_copy_does_not_depend_on_other_rows(spark, folder):
    copies = [(900, PASSAGE), (895, PASSAGE), (897, f"{PASSAGE} "), (895, PASSAGE)]
    for others in ([], [(7, GOOD), (7, "another text")], [(None, None), (None, "one more")]):
        kept = left(spark, corpus_pipeline.one_of_each_group, copies + others, folder)
        assert kept == sorted([(895, PASSAGE), *others], key=str)


def test_benchmark_passages(spark, folder):
    texts = [(None, f"x {PASSAGE}"), (None, GOOD), (1, PASSAGE), (1, "another text"), (None, None)]
    assert left(spark, corpus_pipeline.without_benchmark_passages, texts, folder) == sorted([texts[1], texts[3], texts[4]], key=str)


def test_secrets(spark, folder):
    texts = [(None, f"key {TOKEN}"), (1, f"{TOKEN} of one"), (1, "another text that is longer than a token"), (None, None)]
    want = [(None, "key [secret]"), (1, "[secret] of one"), *texts[2:]]
    assert left(spark, corpus_pipeline.without_secrets, texts, folder) == sorted(want, key=str)

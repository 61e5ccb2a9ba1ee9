"""The manifest against a tree that is built in plain Python and folded up leaf by leaf."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from cadastral.llm import merkle_manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, leaf string"
#: Made up for the tests: one large source, a single row, no source, NULLs, repeated ids and rows.
ROWS = [
    *[(i, f"line {i}\nend" if i % 3 else f"line {i}", "large", "en", 9, "own") for i in range(100)],
    (200, "alone\n", "single", None, None, "own"),
    (201, None, None, "en", 0, "own"),
    (202, "é\n\n", None, "fr", 3, "own"),
    (202, "é\n\n", None, "fr", 3, "own"),
    (None, "no id\n", "éa", "fr", 3, "own"),
    (203, "", "éa", "fr", 0, "own"),
]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, source, lang, n_chars, *_):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def folded(nodes, at, node):
    """The root, the siblings and the root with ``node`` in the place ``at``."""
    beside = []
    while len(nodes) > 1:
        run = at - at % 3
        before, after = nodes[run:at], nodes[at + 1 : run + 3]
        beside, node = beside + before + after, digest(*before, node, *after)
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], beside, node


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
    subroots = [folded([leaf(*r) for r in groups[name]], 0, "")[0] for name in names]
    for place, name in enumerate(names):
        leaves = [leaf(*r) for r in groups[name]]
        for i, r in enumerate(groups[name]):
            changed = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0 and r[1] is not None
            new = leaf(r[0], r[1].replace("\n", ""), *r[2:]) if changed else leaves[i]
            _, own, top = folded(leaves, i, new)
            root, upper, top = folded(subroots, place, top)
            yield r[0], leaves[i], subroots[place], root, digest(*own, *upper), top, top == root


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_every_leaf_is_proved(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", merkle_manifest.FANOUT**levels)
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    monkeypatch.setattr(merkle_manifest, "table", lambda *_: docs)
    found = sorted(map(tuple, merkle_manifest.document_manifest(spark, "").collect()), key=str)
    assert found == sorted(expected(ROWS), key=str)
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("rows", [[], ROWS[:1]])
def test_small_tables(spark, monkeypatch, rows):
    monkeypatch.setattr(merkle_manifest, "table", lambda *_: spark.createDataFrame(rows, SCHEMA))
    assert list(map(tuple, merkle_manifest.document_manifest(spark, "").collect())) == list(expected(rows))


def test_a_version_copies_the_ancestors_only():
    tree = merkle_manifest.build([digest(str(i)) for i in range(20)], 3)
    version = merkle_manifest.copied_path(digest("new"), merkle_manifest.siblings(tree, 13))
    changed = merkle_manifest.build([digest("new") if i == 13 else n for i, n in enumerate(tree[0])], 3)
    assert version == [level[13 // 3**k] for k, level in enumerate(changed)]
    assert sum(a != b for x, y in zip(tree, changed, strict=True) for a, b in zip(x, y, strict=True)) == len(version)

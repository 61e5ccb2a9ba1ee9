"""Prove with a Merkle tree which rows of a dataset are unchanged.

Every row is a leaf. The leaves of one group (say, one source) form a tree, each node
the digest of up to FANOUT consecutive ones below it; the groups' roots form the tree
on top. Its root stands for the whole dataset, and a row's siblings on the way up prove
that the row belongs to it.

The trees are persistent: a changed leaf makes a new version that shares every node
with the original but the leaf's own ancestors, so a version costs one new node for
each level. Trees are cut into aligned blocks of BLOCK_LEVELS levels, and a task holds one
block at a time, however large a group is. The roots of the blocks are the leaves
of the blocks above, up to the root. On the way back down each block gets the
siblings above it once, and its versions continue there.

Edge cases: a NULL field counts as ``-``. Rows without a group form one, which comes
first; within a group, rows are ordered by id (NULL first) and equal ids by their leaf.
Repeated rows are leaves of their own. A run of fewer than FANOUT nodes, even of one, is
digested like any other; a tree of one leaf is that leaf. No rows give no tree. A very
long row is digested where it is read, and only its digest goes on.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm.words import materialized, table
from cadastral.operators.numbering import numbered

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FANOUT = 3
#: Levels of a tree that one task builds at a time, over up to FANOUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 8
BLOCK = FANOUT**BLOCK_LEVELS

NODE = "tree bigint, size bigint, place bigint, digest string"
PATH = "tree bigint, place bigint, siblings array<struct<before: string, after: string>>, top string"


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field's length in bytes, a colon and its value, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(nodes: Iterable[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(size: int) -> int:
    """The levels above ``size`` nodes that lie within their block."""
    n = 0
    while size > 1 and n < BLOCK_LEVELS:
        size, n = -(-size // FANOUT), n + 1
    return n


def build(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, from the leaves up."""
    tree = [leaves]
    for _ in range(levels):
        below = tree[-1]
        tree.append([_digest(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return tree


def siblings(tree: list[list[str]], leaf: int) -> Iterator[tuple[str, str]]:
    """The digests before and after the leaf's ancestor in its run, level by level."""
    for level in tree[:-1]:
        run = leaf - leaf % FANOUT
        yield "".join(level[run:leaf]), "".join(level[leaf + 1 : run + FANOUT])
        leaf //= FANOUT


def copied_path(leaf: str, beside: Iterable[tuple[str, str]]) -> list[str]:
    """The nodes of a new version that differ from the original: a leaf and its ancestors."""
    copies = [leaf]
    for before, after in beside:
        copies.append(_digest((before, copies[-1], after)))
    return copies


def _block_root(key: tuple, nodes: pa.Table) -> pa.Table:
    size = nodes.column("size")[0].as_py()
    top = build(nodes.sort_by("place").column("digest").to_pylist(), _levels(size))[-1]
    return pa.table({"tree": [key[0].as_py()], "size": [-(-size // BLOCK)], "place": [key[1].as_py()], "digest": top})


def _with_paths(finish: Callable[[pa.Table, list[list[tuple[str, str]]], dict], pa.Table]) -> Callable:
    """Apply ``finish`` to a block's nodes, their siblings within the block and the path above it."""

    def lead_up(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        tree = build(nodes.column("digest").to_pylist(), _levels(nodes.column("size")[0].as_py()))
        return finish(nodes, [list(siblings(tree, i)) for i in range(len(nodes))], above.to_pylist()[0])

    return lead_up


def _node_paths(nodes: pa.Table, inside: list, above: dict) -> pa.Table:
    paths = [[{"before": b, "after": a} for b, a in own] + above["siblings"] for own in inside]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    columns = [nodes.column("tree"), nodes.column("place"), pa.array(paths, kind), pa.array([above["top"]] * len(nodes), pa.string())]
    return pa.table(columns, names=["tree", "place", "siblings", "top"])


def _verdicts(nodes: pa.Table, inside: list, above: dict) -> pa.Table:
    upper = [(s["before"], s["after"]) for s in above["siblings"]]
    upper_text = "".join(b + a for b, a in upper)
    leaves, changed = nodes.column("digest").to_pylist(), nodes.column("changed").to_pylist()
    proofs, folded = [], []
    for leaf, new, own in zip(leaves, changed, inside, strict=True):
        proofs.append(_digest([b + a for b, a in own] + [upper_text]))
        block_root = copied_path(new or leaf, own)[-1]
        folded.append(copied_path(block_root, upper)[-1])
    n = len(nodes)
    columns = {
        "doc_id": nodes.column("doc_id"),
        "leaf": nodes.column("digest"),
        "subroot": pa.array([above["subroot"]] * n, pa.string()),
        "root": pa.array([above["top"]] * n, pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()),
        "folded_root": pa.array(folded, pa.string()),
    }
    return pa.table(columns)


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _blocks(nodes: DataFrame) -> DataFrame:
    """The root of each block, as a node of the tree above."""
    return materialized(nodes.select("tree", "size", "place", "digest").groupBy("tree", _block()).applyInArrow(_block_root, NODE))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the foot of each layer of blocks, and the trees' roots."""
    layers = []
    while not nodes.where("size > 1").isEmpty():
        layers.append(nodes)
        nodes = _blocks(nodes)
    return layers, nodes


def _descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The paths of the lowest layer's nodes, given those of the trees' roots."""
    for nodes in reversed(layers):
        own, upper = nodes.groupBy("tree", _block()), above.groupBy("tree", "place")
        above = materialized(own.cogroup(upper).applyInArrow(_with_paths(_node_paths), PATH))
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """Prove every leaf, and the version of the dataset that each changed leaf makes.

    ``leaves`` has the columns group_key, doc_id, digest and changed (the digest after a
    change, or NULL). Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root) for each:
    the roots of its group and of all, the digest of its siblings from the bottom up,
    and the root of the version with the changed leaf (or with the same one).
    """
    order = [F.asc_nulls_first("group_key"), F.asc_nulls_first("doc_id"), F.asc("digest")]
    placed = numbered(materialized(leaves.select("group_key", "doc_id", "digest", "changed")), *order)
    groups = placed.groupBy("group_key").agg(F.min("position").alias("start"), F.count("*").alias("size"))
    trees = materialized(numbered(groups, F.asc("start"), name="tree").withColumnRenamed("group_key", "of_group"))
    nodes = materialized(
        placed.join(trees, F.col("group_key").eqNullSafe(F.col("of_group"))).select(
            "tree", "size", (F.col("position") - F.col("start")).alias("place"), "digest", "doc_id", "changed"
        )
    )
    # The blocks of leaves are built even where a group has one leaf, so that all leaves take the same way.
    layers, subroots = _climb(_blocks(nodes))
    count = trees.count()
    tops = subroots.select(F.lit(-1).cast("long").alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("place"), "digest")
    top_layers, root = _climb(tops)
    none = F.array().cast("array<struct<before: string, after: string>>").alias("siblings")
    top_paths = _descend(top_layers, root.select("tree", "place", none, F.col("digest").alias("top")))
    group_paths = top_paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", "top")
    above = _descend(layers, group_paths).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    kind = dict(leaves.dtypes)["doc_id"]
    return (
        nodes.groupBy("tree", _block())
        .cogroup(above.groupBy("tree", "place"))
        .applyInArrow(
            _with_paths(_verdicts),
            f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
        )
    )


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document, after half of them lost their line breaks.

    The change stands for a lossy copy: it touches the documents whose id has an even
    CRC-32, and ``verified`` tells which of them no longer match the manifest.
    """
    docs = table(spark, source_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    joined_lines = F.replace("text", F.lit("\n"), F.lit(""))
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select(
        F.col("source").alias("group_key"),
        "doc_id",
        row_digest(*map(F.col, fields), F.col("text")).alias("digest"),
        F.when(altered, row_digest(*map(F.col, fields), joined_lines)).alias("changed"),
    )
    return manifest(leaves).withColumn("verified", F.col("folded_root") == F.col("root"))

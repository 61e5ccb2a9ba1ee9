"""Walks through graphs that are given as edge DataFrames.

``connected_components`` alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is one
grouped minimum and one join; the number of rounds grows with the logarithm
of the component size, not its diameter, so long chains stay cheap. Every
round is checkpointed to the session's checkpoint folder, which cuts the
lineage and makes a lost executor cost one round, not the whole history.

``inherited`` follows directed edges one step a round, as long as anything new is reached.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.workspace import shared_root


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Every node's larger neighbours are re-linked to the node's
    neighbourhood minimum."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(mins, "u")
    return _canonical(linked, "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are re-linked to the smallest of them."""
    mins = e.groupBy("b").agg(F.min("a").alias("m"))
    j = e.join(mins, "b")
    return _canonical(
        j.select(F.col("a").alias("x"), F.col("m").alias("y")).unionByName(
            j.select(F.col("b").alias("x"), F.col("m").alias("y"))
        ),
        "x",
        "y",
    )


def _all_stars(e: DataFrame) -> bool:
    """Whether every edge leads from a component's smallest node straight to another of its nodes."""
    ends = e.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        e.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.max("up").alias("up"), F.sum("down").alias("down"))
    # A node below another one has that one edge only, and no edge down.
    return not nodes.agg(F.max((F.col("down") > 0) & (F.col("up") + F.col("down") > 1))).first()[0]


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node that has an edge; component is the
    smallest node id of the node's connected component.

    Node ids are strings (or any orderable type); edges are undirected.
    """
    e = _canonical(edges, src, dst).checkpoint()
    for _ in range(max_rounds):
        if _all_stars(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge joins a node to its component's minimum.
    roots = e.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    leaves = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return roots.unionByName(leaves)


def inherited(held: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, *what, levels): what every node holds itself or can reach.

    ``held`` has a column node and any others, the things held; a node also gets what
    ``dst`` holds, and so on, for each edge from it (``src``). ``levels`` is the smallest
    number of edges to a thing. Circles and repeated rows are no trouble: a round only carries on
    what is new to its node, and the rounds end when nothing is.

    Nodes that no edge leads to keep what they have without another shuffle.
    """
    shared_root(held.sparkSession)
    columns = held.columns
    edges = edges.where("src != dst").select("src", "dst").distinct().checkpoint()
    sources = edges.select(F.col("dst").alias("node")).distinct()
    own = held.distinct().withColumn("levels", F.lit(0))
    # What nodes hold is only carried on, and only compared, where edges start or end.
    touched = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    known = own.join(touched, "node", "left_semi").checkpoint()
    rounds, fresh, level = [own], known, 0
    while True:
        level += 1
        reached = (
            edges.join(fresh.join(sources, "node", "left_semi").withColumnRenamed("node", "dst"), "dst")
            .select(F.col("src").alias("node"), *[c for c in columns if c != "node"])
            .distinct()
        )
        fresh = reached.join(known, columns, "left_anti").select(*columns, F.lit(level).alias("levels")).checkpoint()
        if fresh.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        rounds.append(fresh)
        known = known.unionByName(fresh)

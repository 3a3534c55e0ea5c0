"""Connected components of an edge list by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node but the roots; root is the smallest node it is linked to.

    edges has two columns of one type, in any order and with repeats; links from
    a node to itself count for nothing. Each step joins every node to the
    smallest of its neighbours, found by a partial and a final min, so a node
    with very many links costs one row per task. Each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (edges[c] for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = edges.where("node <> root").distinct().checkpoint()
    before = None
    while (now := _summary(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the smallest neighbour."""
    both = edges.union(edges.select("root", "node")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    moved = both.where("other > node").join(lowest, "node")
    return moved.select(F.col("other").alias("node"), F.least("node", "low").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), "low")
    return moved.union(lowest).toDF("node", "root").distinct()

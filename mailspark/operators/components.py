"""Connected components of an edge table, by star contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.session import materialize


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    The large step moves a node's larger neighbours, the small step its smaller
    ones and the node itself. Neither changes which nodes are connected.
    """
    both = edges if small else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = both.join(least, "a")
    moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if not small else linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if small:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR (up > 0 AND down > 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots: the smallest node that it reaches.

    Loops and repeated edges do no harm; an empty table gives an empty result.
    Each round is written to the shared checkpoint folder; the number of rounds
    grows with the logarithm of the longest chain.
    """
    pair = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(pair.where("a <> b").distinct(), "links")
    while not _settled(edges):
        edges = materialize(_star(materialize(_star(edges, small=False), "stars"), small=True), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

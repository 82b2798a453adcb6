"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def shared_links(links: DataFrame) -> DataFrame:
    """The links (columns node, root) to roots that more than one node is linked to; the others connect nothing."""
    shared = links.groupBy("root").agg(F.min("node").alias("_first"), F.max("node").alias("_last")).where("_first != _last")
    return links.join(shared, "root", "left_semi").select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns node, root) with the smallest node of its component as ``root``.

    Large-star and small-star steps alternate: each links the neighbours
    of a node to the smallest of them, until only stars are left.  The
    number of rounds grows with the logarithm of the longest path.  Edges
    never outnumber the first ones by more than the number of nodes.
    """
    checkpoint_dir(edges.sparkSession)

    def star(pairs: DataFrame, larger_only: bool) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("low"))
        linked = pairs.join(lowest, "a")
        moved = linked.where(F.col("b") > F.col("a")) if larger_only else linked
        rows = moved.select(F.col("b").alias("node"), F.col("low").alias("root"))
        rows = rows if larger_only else rows.union(lowest.select("a", "low"))
        return rows.where("node != root").distinct()

    def settle(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = pairs.checkpoint()
        return pairs, tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_003)).first())

    current, mark = settle(edges.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct())
    while mark[0]:
        both = current.toDF("a", "b").union(current.select("root", "node"))
        large = star(both, True)
        small = star(large.select(F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b")), False)
        before = mark
        current, mark = settle(small)
        if mark == before:
            break
    return current.union(current.select("root", "root").distinct())

"""Connected components of a graph that no single machine has to hold.

Each round gives every node the best-ordered node among itself and its
neighbours as representative and contracts the graph to the representatives.
Rounds order nodes by id, which collapses stars at once, and by a fresh random
hash in turn, which shrinks any graph by a constant factor on average. The number
of rounds therefore grows with the logarithm of the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``; nodes that are connected share their root.

    ``links`` has the long columns a and b; direction, repeats and loops don't matter.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = written(both.filter("a != b").distinct(), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        best = _contract(links, turn)
        links = written(_between(links, best), "links")
        if roots is None:
            roots = best
        else:
            later = best.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
            roots = roots.join(later, F.col("root") == F.col("_node"), "left").select(
                "node", F.coalesce("_root", "root").alias("root")
            )
        turn += 1
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _contract(links: DataFrame, turn: int) -> DataFrame:
    def order(node: str):
        first = F.xxhash64(F.col(node), F.lit(turn)) if turn % 2 else F.col(node)
        return F.struct(first.alias("order"), F.col(node).alias("node"))

    best = links.groupBy("a").agg(F.min(order("b")).alias("best")).withColumn("own", order("a"))
    return written(best.select(F.col("a").alias("node"), F.least("best", "own")["node"].alias("root")), "roots")


def _between(links: DataFrame, best: DataFrame) -> DataFrame:
    """The links between different representatives."""
    left = best.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    right = best.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    return (
        links.join(left, "a")
        .join(right, "b")
        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        .filter("a != b")
        .distinct()
    )

"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.stored import StoredTable, stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with ``low``, the least of the node and its others."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low, "node").withColumn("low", F.least("node", "low"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (a, b) that can reach a lesser one; root
    is the least of them. Nodes that are missing are their own root.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    larger neighbours, then smaller ones, are hung on the least neighbour until
    every component is a star. Minima are combined before the shuffle and the
    joins may be split, so a node with very many links does not hold up a task.
    Links of a node to itself are ignored; no link gives an empty table.
    """
    current: StoredTable = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")))
    before = _state(current.frame)
    while before[0]:
        down = current.frame
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_lowest_neighbour(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")))
        hung = _lowest_neighbour(large.distinct())
        small = hung.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        following = stored(small.where("node != other").distinct())
        current.drop()
        current, after = following, _state(following.frame)
        if after == before:
            break
        before = after
    return current.frame.select("node", F.col("other").alias("root"))

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fjord.llm.scratch import Scratch


def _linked_to_least(links: DataFrame, downward: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and the node.

    downward: only the smaller neighbours, and the node itself; else only the larger ones.
    """
    both = links if downward else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    node, other = ("b", "a") if downward else ("a", "b")
    least = both.groupBy(node).agg(F.min(other).alias("least")).withColumn("least", F.least("least", node))
    moved = both.join(least, node)
    if downward:
        moved = moved.select(F.col("least"), F.col(other).alias("far")).unionByName(
            least.select("least", F.col(node).alias("far")))
    else:
        moved = moved.filter(F.col(other) > F.col(node)).select("least", F.col(other).alias("far"))
    return moved.filter("least < far").select(F.col("least").alias("a"), F.col("far").alias("b"))


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Least node reachable from each linked node: node, component.

    links: a and b, two comparable columns. Links are replaced by links to ever smaller
    nodes until they form stars; the number of turns grows with the logarithm of the size.
    No node's neighbours are gathered in one place.
    """
    def stored(turn: int, df: DataFrame) -> tuple[DataFrame, dict]:
        state = Observation()
        watched = df.distinct().observe(state, F.count("*").alias("links"), F.sum(
            F.xxhash64("a", "b").cast("decimal(20,0)")).alias("hashes"))
        return scratch.table(watched, f"{name}-{turn}"), state.get

    current, state = stored(0, links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    turn, before = 0, None
    while state != before:
        before, turn = state, turn + 1
        current, state = stored(turn, _linked_to_least(_linked_to_least(current, False), True))
        scratch.drop(f"{name}-{turn - 1}")
    return current.select(F.col("b").alias("node"), F.col("a").alias("component"))

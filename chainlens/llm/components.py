"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ranked(node: str, round_: int) -> Column:
    """The node behind a hash that differs from round to round."""
    return F.struct(F.xxhash64(node, F.lit(round_)).alias("rank"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; null and equal ends are left out.

    Each round lets every node join the neighbour of the lowest hash, itself included,
    and replaces the ends of the links by the nodes joined; links inside one node
    vanish. As the hash changes with the round, the number of nodes falls by a constant
    factor on average whatever the shape of the graph. Then the rounds are followed
    from the last to the first. ``component`` is any one node of the component. All
    rounds run as joins of checkpointed tables, so lost executors repeat one round.
    """
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    joined: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(_ranked("b", len(joined))).alias("to"))
        moves = lowest.select(F.col("a").alias("node"), F.least(_ranked("a", len(joined)), "to")["node"].alias("component")).checkpoint()
        joined.append(moves)
        ends = moves.select(F.col("node").alias("a"), F.col("component").alias("x"))
        others = moves.select(F.col("node").alias("b"), F.col("component").alias("y"))
        links = links.join(ends, "a").join(others, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = joined.pop()
    while joined:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = joined.pop().join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return found


def label_nodes(nodes: DataFrame, links: DataFrame, least: str) -> DataFrame:
    """``(node, component, label)`` for each row of ``nodes(node, least)``: its component and the smallest ``least`` there; nodes are unique."""
    found = components(links).withColumnRenamed("node", "n")
    joined = nodes.join(found, F.col("node") == F.col("n"), "left").select("node", least, F.coalesce("component", "node").alias("component")).checkpoint()
    labels = joined.groupBy("component").agg(F.min(least).alias("label"))
    return joined.join(labels, "component").select("node", "component", "label")

"""Trees from rows that name their parent: roots, levels, paths and sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _climb(links: DataFrame, path: Column) -> DataFrame:
    """``node, up, path`` once every node that can has passed its root (``up`` null).

    Each round doubles the distance to ``up`` and puts the path of the nodes
    skipped in front, so rounds grow with the logarithm of the depth.  Levels
    have no gaps: a round that finishes no node leaves only nodes that never
    reach a root.
    """
    state = links.select("node", "up", path.alias("path")).checkpoint()
    before, waiting = None, state.filter("up is not null").count()
    while waiting and waiting != before:
        above = state.select(F.col("node").alias("up"), F.col("up").alias("_next"),
                             F.col("path").alias("_above"))
        state = state.join(above, "up", "left").select(
            "node", F.col("_next").alias("up"),
            F.when(F.col("_above").isNull(), F.col("path"))
            .otherwise(F.concat("_above", "path")).alias("path")).checkpoint()
        before, waiting = waiting, state.filter("up is not null").count()
    return state


def tree_of(nodes: DataFrame, key: str, parent: str, below: str = "nodes_below") -> DataFrame:
    """``nodes`` with ``root_id``, ``level``, ``path`` (root first) and the number of nodes below.

    ``key`` is unique and not null.  A node whose parent is no node is a root.
    Nodes in a circle of parents, or under one, reach no root: the new columns
    are null.  They are found before any path is built, as theirs would never end.
    """
    known = nodes.select(F.col(key).alias("up"))
    links = nodes.select(F.col(key).alias("node"), F.col(parent).alias("_parent")).join(
        known, F.col("_parent") == F.col("up"), "left").select("node", "up").checkpoint()
    rooted = _climb(links, F.array().cast("array<bigint>")).filter("up is null").select("node")
    paths = _climb(links.join(rooted, "node", "left_semi"), F.array("node")).select("node", "path")
    sizes = (paths.select(F.explode("path").alias("node")).groupBy("node")
             .agg((F.count(F.lit(1)) - 1).alias(below)))
    tree = paths.join(sizes, "node").select(
        F.col("node").alias(key), F.element_at("path", 1).alias("root_id"),
        F.size("path").alias("level"), "path", below)
    return nodes.join(tree, key, "left")

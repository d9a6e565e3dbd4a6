"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of ``links`` (``a, b``).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Rounds grow
    with the logarithm of the longest chain.  Minima are partial aggregates and
    joined back, so a node with very many links is split like any skewed join.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
            "a > b").distinct()

    def star(edges: DataFrame, both: bool) -> DataFrame:
        sides = edges.union(edges.select("b", "a")) if both else edges
        least = sides.groupBy("a").agg(F.min("b").alias("_least")).withColumn(
            "_least", F.least("a", "_least"))
        near = sides.join(least, "a")
        larger = near.filter("b > a") if both else near.filter("b > _least")
        moved = larger.select(F.col("b").alias("a"), F.col("_least").alias("b"))
        return ordered(moved if both else moved.union(
            least.select("a", F.col("_least").alias("b"))))

    edges, before = ordered(links).checkpoint(), None
    while True:
        edges = star(star(edges, True), False).checkpoint()
        count, mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (count, mark) == before:
            break
        before = (count, mark)
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

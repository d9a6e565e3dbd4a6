"""Approximate nearest neighbours by cosine through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under its
leaf.  A query walks the tree best bin first: a priority queue holds the
branches met so far, and the nearest is opened next, until as many leaves are
visited as the calibration found necessary for the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 20_000  # rows, and queries, that meet in one group at most, give or take


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Tree:
    """Centroids in levels; ``children`` of a node, or its number as a leaf."""

    def __init__(self, sample: np.ndarray, fanout: int, leaf_size: int, seed: int = 3):
        self.centres, self.children, self.leaf = [sample.mean(axis=0)], [[]], [-1]
        self.leaves, rng, open_nodes = 0, np.random.default_rng(seed), [(0, sample)]
        while open_nodes:
            node, members = open_nodes.pop()
            parts = self._split(members, fanout, rng) if len(members) > leaf_size else []
            if len(parts) < 2:
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            for part in parts:
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), part))
                self.centres.append(part.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(members: np.ndarray, fanout: int, rng: np.random.Generator) -> list[np.ndarray]:
        centres = members[rng.choice(len(members), fanout, replace=False)]
        for _ in range(8):
            near = np.argmax(members @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
            centres = np.array([members[near == i].mean(axis=0) if (near == i).any() else c
                                for i, c in enumerate(centres)])
        return [members[near == i] for i in np.unique(near)]

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, going down by the nearest centroid."""
        leaf, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                leaf[rows] = self.leaf[node]
                continue
            centres = self.centres[self.children[node]]
            near = np.argmax(vectors[rows] @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
            waiting += [(child, rows[near == i]) for i, child in enumerate(self.children[node])]
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves by best bin first."""
        far = ((self.centres - query) ** 2).sum(axis=1)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaf[node]
            for child in self.children[node]:
                heapq.heappush(queue, (far[child], child))


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """Leaves to visit so that this share of the sample's true neighbours is found."""
    if len(sample) < 2:
        return 1
    asked = np.arange(min(queries, len(sample)))
    likeness = sample[asked] @ sample.T
    likeness[asked, asked] = -2
    nearest = np.argsort(-likeness, axis=1)[:, :min(k, len(sample) - 1)]
    leaf, needed = tree.file(sample), []
    for query, found in zip(sample[asked], nearest, strict=True):
        order = {name: i for i, name in enumerate(tree.visit(query), 1)}
        needed += [order[x] for x in leaf[found]]
    return int(np.sort(needed)[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 5, recall: float = 0.97,
                       sample: int = 20_000, fanout: int = 8, leaf_size: int = 100) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest other vectors of each query.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``queries`` is a condition on
    ``vec_id``.  Scores are cosines in double precision; ties go to the smaller
    id.  Vectors that are null, zero, hold null or non-finite components or
    differ in length from most take no part; of rows with equal ids the smallest
    vector counts.  At most ``sample`` vectors fit the tree, all are filed.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter(
        "vec_id is not null")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = usable.filter(sound & F.exists("v", lambda x: x != 0)).groupBy("vec_id").agg(
        F.min("v").alias("v")).checkpoint()
    width = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("v") == width["n"])
    learned = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    points = _unit(np.stack(learned["v"]))
    tree = Tree(points, fanout, leaf_size)
    visits = calibrate(tree, points, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=shared.value.file(_unit(np.stack(batch["v"]))))

    # Of equal vectors no query needs more than the k + 1 smallest ids.
    same = Window.partitionBy("v").orderBy("vec_id")
    filed = (usable.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k + 1)
             .select("vec_id", "v").mapInPandas(file, "vec_id long, v array<double>, leaf long")
             .checkpoint())
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            leaves = []
            for query in _unit(np.stack(batch["v"])):
                seen, held = [], 0
                for leaf in shared.value.visit(query):
                    if len(seen) >= visits and held > k:
                        break
                    if leaf in sizes:
                        seen.append(leaf)
                        held += sizes[leaf]
                leaves.append(seen)
            yield pd.DataFrame({"query_id": batch["vec_id"], "q": batch["v"],
                                "leaf": leaves}).explode("leaf").astype({"leaf": "int64"})

    asked = usable.filter(queries).mapInPandas(
        walk, "query_id long, q array<double>, leaf long").checkpoint()
    crowds = {r["leaf"]: r["count"] for r in asked.groupBy("leaf").count().collect()}
    split = spark.createDataFrame(
        [(leaf, -(-n // BLOCK), -(-crowds.get(leaf, 1) // BLOCK)) for leaf, n in sizes.items()],
        "leaf long, rows long, crowd long")
    # A large leaf, or one that many queries visit, is split: every part of its
    # rows meets every part of its queries.
    rows = filed.join(F.broadcast(split), "leaf").select(
        "leaf", "vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.col("rows")).alias("i"),
        F.explode(F.expr("sequence(0L, crowd - 1)")).alias("j"))
    asked = asked.join(F.broadcast(split), "leaf").select(
        "leaf", "query_id", "q", F.pmod(F.xxhash64("query_id"), F.col("crowd")).alias("j"),
        F.explode(F.expr("sequence(0L, rows - 1)")).alias("i"))

    def meet(near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(near) and len(asking):
            v, ids = np.stack(near["v"]), near["vec_id"].to_numpy()
            unit = _unit(v)
            for at in range(0, len(asking), 256):
                part = asking.iloc[at:at + 256]
                q, own = np.stack(part["q"]), part["query_id"].to_numpy()
                likeness = _unit(q) @ unit.T
                likeness[own[:, None] == ids[None, :]] = -2
                least = np.partition(likeness, -k, axis=1)[:, -k] if len(ids) > k else np.full(
                    len(q), -1.5)
                a, b = np.nonzero(likeness >= np.maximum(least, -1.5)[:, None] - 1e-12)
                exact = (q[a] * v[b]).sum(axis=1) / (
                    np.linalg.norm(q[a], axis=1) * np.linalg.norm(v[b], axis=1))
                found.append(pd.DataFrame({"query_id": own[a], "vec_id": ids[b], "score": exact}))
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})

    keys = ["leaf", "i", "j"]
    pairs = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        meet, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

"""Near duplicates by SimHash fingerprints, linked through BK-trees.

Fingerprints within the radius agree on some of their bit blocks, so they are
grouped by the bits they share; each group's fingerprints form a BK-tree,
whose children are keyed by their distance to the parent, and a search follows
only edges within the radius of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.components import connected_components
from feedload.llm.each_value import each_value
from feedload.llm.names import free_name

HOT_GROUP = 2048  # fingerprints with equal shared bits, from which they are grouped more finely
BUCKET_ROWS = 100_000  # about as many rows are searched at a time


def fingerprint(text: str, words: int) -> int:
    """A signed 64-bit SimHash of a text's word shingles, repeats included."""
    import xxhash

    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, words: int) -> Column:
    """The fingerprint of each text as a long; 0 without words or for null."""
    return each_value(lambda t: fingerprint(t, words) if t else 0, "long")(text)


class BKForest:
    """One BK-tree per group, built and searched for all groups at once.

    Items are inserted in their order: the first of a group is its root, and an
    item goes down the edge of its distance until that edge is free.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.prints = prints
        _, first, group = np.unique(groups, return_index=True, return_inverse=True)
        self.root = first[group]
        going, at, keys, children = np.arange(len(prints)), self.root.copy(), [], []
        going = going[going != self.root]
        while len(going):
            edge = at[going] * 65 + self.distance(going, at[going])
            taken, new, which = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(taken)
            children.append(going[new])
            at[going] = going[new][which]
            going = going[at[going] != going]
        keys = np.concatenate([np.zeros(0, np.int64), *keys])
        order = np.argsort(keys)
        self.edges = keys[order]
        self.children = np.concatenate([np.zeros(0, np.int64), *children])[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def links(self, radius: int, at_once: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of items within the radius, in parts of bounded size."""
        for start in range(0, len(self.prints), at_once):
            asked = np.arange(start, min(start + at_once, len(self.prints)))
            waiting = [(asked, self.root[asked])]
            while waiting:
                query, node = waiting.pop()
                if len(query) > 1 << 20:
                    half = len(query) // 2
                    waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                    continue
                away = self.distance(query, node)
                near = (away <= radius) & (query != node)
                yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(away - radius, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(away + radius, 64),
                                       side="right")
                many = high - low
                if many.sum():
                    steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    waiting.append((np.repeat(query, many),
                                    self.children[np.repeat(low, many) + steps]))


def _spanning(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Per item, the smallest item it is linked to in some steps: links no one needs twice go."""
    label = np.arange(len(prints))
    for a, b in BKForest(groups, prints).links(radius):
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]
            left = label[a] != label[b]
            a, b = a[left], b[left]
    return label


def _shared_bits(radius: int, bits: list[int], blocks: int) -> list[int]:
    """Masks over ``bits`` such that two prints within the radius agree on one of them."""
    parts = [sum(1 << int(b) for b in part) for part in np.array_split(bits, blocks)]
    return [sum(kept) for kept in combinations(parts, blocks - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between distinct longs ``print`` that join all within the radius.

    Two prints at most ``radius`` bits apart agree on two of radius + 2 blocks,
    so each print goes to the group of every two blocks.  Groups of one end
    there.  A group above ``HOT_GROUP`` prints is grouped again by the bits it
    left free, which bounds any group by the bits that remain.
    """
    def grouped(df: DataFrame, masks: Column) -> DataFrame:
        return df.select("print", F.explode(masks).alias("mask")).withColumn(
            "shared", F.col("print").bitwiseAND(F.col("mask")))

    first = _shared_bits(radius, list(range(64)), radius + 2)
    finer = {m: [_signed(m | n) for n in _shared_bits(
        radius, [b for b in range(64) if not m >> b & 1], radius + 2)] for m in first}
    rows = grouped(prints, F.array(*[F.lit(_signed(m)) for m in first]))
    counts = rows.groupBy("mask", "shared").count().filter("count > 1")
    rows = rows.join(counts, ["mask", "shared"]).checkpoint()
    again = F.create_map(*[c for m, ns in finer.items() for c in (
        F.lit(_signed(m)), F.array(*[F.lit(n) for n in ns]))])
    hot = grouped(rows.filter(F.col("count") > HOT_GROUP), again[F.col("mask")])
    rows = rows.filter(F.col("count") <= HOT_GROUP).select("print", "mask", "shared").union(hot)
    buckets = max(1, rows.count() // BUCKET_ROWS)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mask", "shared", "print"], ignore_index=True)
        shared = group.groupby(["mask", "shared"], sort=False).ngroup().to_numpy()
        values = group["print"].to_numpy()
        label = _spanning(shared, values.view(np.uint64), radius)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": values[linked], "b": values[label[linked]]})

    bucket = F.pmod(F.xxhash64("mask", "shared"), F.lit(buckets)).alias("bucket")
    return rows.groupBy(bucket).applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``doc_id, print, component_id`` of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    the component is the smallest ``doc_id`` reachable over links.  Texts
    without words (and null texts) have fingerprint 0 and link like others.
    Documents without an id take part, but never name a component of others.
    """
    marked = docs.select("doc_id", simhash(F.col("text"), words).alias("print")).checkpoint()
    groups = marked.groupBy("print").agg(F.min("doc_id").alias("_first"))
    links = near_links(groups.select("print"), radius)
    parts = connected_components(links).withColumnRenamed("node", "print")
    joined = groups.join(parts, "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    names = joined.groupBy("component").agg(F.min("_first").alias("component_id"))
    return marked.join(joined.join(names, "component").select("print", "component_id"), "print")


def drop_near_duplicates(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest ``doc_id``, rows without one last.

    A row is told by its id and its text, so different texts that share an id,
    or have none, are documents of their own.
    """
    row = free_name(docs, "_row")
    named = docs.withColumn(row, F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    kept = near_duplicates(named.select(F.col(row).alias("doc_id"), "text"), words, radius).select(
        F.col("component_id").alias(row)).distinct()
    return named.join(kept, row, "left_semi").dropDuplicates([row]).select(docs.columns)

"""Importance resampling: draw the documents that look most like a target's texts.

Runs of words, hashed into buckets, are counted in the corpus and in the target.
Texts repeat whole lines (menus, licences, greetings), so lines are the unit of
work: each distinct line is read once and counts as often as it occurs.  Runs
that go on from one line to the next are added by themselves.

A document's weight is the mean gain of its runs: how much more often the target
has their buckets.  With noise from its id added, the highest scores are a sample
without repeats in which documents are drawn in proportion to their likeness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.decontamination import words_of
from feedload.llm.names import free_name

WEIGHED = "n_words long, n_features long, weight long"


class Known(dict):
    """Values of features, worked out when first met; emptied at ``limit``, so memory stays bounded."""

    def __init__(self, value: Callable[[bytes], int], limit: int = 1_000_000):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[feature] = self.value(feature)
        return found


def runs_in(words: list[bytes], length: int) -> list[bytes]:
    """All runs of 1 to ``length`` words of one line."""
    return words if length == 1 else words + [
        b" ".join(words[i:i + n]) for n in range(2, length + 1) for i in range(len(words) - n + 1)]


def runs_across(lines: list[list[bytes]], length: int) -> list[bytes]:
    """All runs of up to ``length`` words that start in one line and end in another."""
    lines = [line for line in lines if line] if length > 1 else []
    words, found, start = list(chain.from_iterable(lines)), [], 0
    for line in lines[:-1]:
        end = start + len(line)
        found += [b" ".join(words[i:i + n]) for n in range(2, length + 1)
                  for i in range(max(start, end - n + 1), end) if i + n <= len(words)]
        start = end
    return found


def bucket_counts(texts: DataFrame, length: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def add_up(features: Iterator[tuple[list[list[bytes]], np.ndarray]]) -> Iterator[pd.DataFrame]:
        bucket = Known(lambda feature: crc32(feature) % buckets)
        total = np.zeros(buckets)
        for found, times in features:
            sizes = [len(f) for f in found]
            at = np.fromiter(map(bucket.__getitem__, chain.from_iterable(found)), np.int64, sum(sizes))
            total += np.bincount(at, np.repeat(times, sizes), buckets)
        hit = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": hit, "n": total[hit].astype(np.int64)})

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return add_up(([runs_in(words_of(line), length) for line in b["line"]], b["times"].to_numpy())
                      for b in batches)

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return add_up(([runs_across([words_of(x) for x in text.split("\n")], length)
                        for text in b["text"]], np.ones(len(b))) for b in batches)

    texts = texts.select("text").filter("text is not null")
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("line"))
             .groupBy("line").agg(F.count("*").alias("times")))
    found = lines.mapInPandas(within, "bucket int, n long")
    if length > 1:
        found = found.unionAll(texts.mapInPandas(across, "bucket int, n long"))
    counts = np.zeros(buckets)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket at most
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Per bucket, 1000 times the log of how much more often the target has it, rounded down."""
    s, t, size = corpus, target, len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))
                    ).astype(np.int64).tolist()


def weigh(docs: DataFrame, target: DataFrame, length: int = 1, buckets: int = 10_000) -> DataFrame:
    """All rows of ``docs`` with ``n_words``, ``n_features`` and ``weight``.

    Words are runs of ASCII letters and digits and all other non-ASCII
    characters, A-Z lower-cased; features are runs of 1 to ``length`` words.
    Texts without words, null ones too, weigh 0.  Columns of these names are
    replaced.
    """
    gain = gains(bucket_counts(docs, length, buckets), bucket_counts(target, length, buckets))

    @F.pandas_udf(WEIGHED)
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = Known(lambda feature: gain[crc32(feature) % buckets])

        def read(line: str) -> tuple[int, int, int]:
            words = words_of(line)
            found = runs_in(words, length)
            return len(words), len(found), sum(map(of.__getitem__, found))

        for texts in batches:
            lines = {line: () for text in texts if text for line in text.split("\n")}
            lines = {line: read(line) for line in lines}
            rows = []
            for text in texts:
                own = (text or "").split("\n")
                words, found, total = map(sum, zip(*[lines.get(x, (0, 0, 0)) for x in own], strict=True))
                if length > 1:
                    more = runs_across([words_of(x) for x in own], length)
                    found, total = found + len(more), total + sum(map(of.__getitem__, more))
                rows.append((words, found, total // found if found else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    names = ["n_words", "n_features", "weight"]
    rows = docs.drop(*names).withColumn("weight", weight("text"))
    return rows.select("*", *[F.col("weight")[name].alias(f"{name}_") for name in names]).drop(
        "weight").withColumnsRenamed({f"{name}_": name for name in names})


def noise(seed: int, doc_id: Column) -> Column:
    """1000 times a Gumbel-distributed number, the same for an id in every run."""
    digits = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(part)))


def draw(weighed: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """All rows with ``score`` and ``rank``: 1, 2, 3 and so on for those drawn, null for the rest.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are
    drawn: the highest scores, ties to the smaller ``doc_id``.  ``weighed`` is
    read twice, so store it first where that is cheaper.

    Scores are whole numbers in a range that doesn't grow with the corpus.  So
    the documents above each score are found from one small table, and only
    documents of equal score are put in order against each other.
    """
    scored, place = weighed.drop("rank"), free_name(weighed, "place")
    scored = scored.withColumn("score", F.col("weight") + noise(seed, F.col("doc_id")))
    able, higher = F.col("n_words") >= least_words, Window.orderBy(F.col("score").desc())
    places = (scored.filter(able).groupBy("score").agg(F.count("*").alias("n"))
              .select(F.struct("score", (F.sum("n").over(higher) - F.col("n")).alias("above"),
                               F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
                               .alias("most")).alias(place))
              .filter(F.col(place)["above"] < F.col(place)["most"]))
    placed = scored.join(places, able & (F.col("score") == F.col(place)["score"]), "left")
    rank = F.col(place)["above"] + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = placed.filter(F.col(place).isNotNull()).withColumn("rank", rank)
    return (drawn.withColumn("rank", F.when(F.col("rank") <= F.col(place)["most"], F.col("rank")))
            .unionByName(placed.filter(F.col(place).isNull())
                         .withColumn("rank", F.lit(None).cast("long"))).drop(place))

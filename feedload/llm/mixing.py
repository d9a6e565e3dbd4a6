"""Mix sources to target weights by repeating and thinning their documents.

Sizes are added up per source and turned into targets; a source's rate is its
target over its size.  Each document appears floor(rate) times, plus once more
when a draw seeded by its id and text falls below the rate's fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.names import free_name

BROADCAST_SOURCES = 100_000  # up to so many sources, texts needn't move to meet their source's rate

def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], total: float,
                   most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total`` times all sizes.  A target stops at ``most`` times its source's
    size, and the excess is shared again by weight until none is above.  Only
    the totals of each sharing reach the driver.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = (sources.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("_cap", F.col("source_size") * float(most)).checkpoint())
    wanted = float(total) * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("_cap") <= F.col("_weight") * level
        now, taken, weight = weighed.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, F.col("_cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0))).first()
        if now == capped or not weight:
            break
        capped, level = now, (wanted - taken) / weight
    return (weighed.withColumn("target", F.least("_cap", F.col("_weight") * level)
                               if weight else F.col("_cap")).drop("_weight", "_cap"))


def _with_draw_key(docs: DataFrame, name: str, text: Column) -> DataFrame:
    """Add what a row's draws hash: its id, its text's hash and its number among equal rows."""
    equal = Window.partitionBy("doc_id", text).orderBy(F.lit(0))
    return docs.withColumn(name, F.xxhash64("doc_id", text, F.row_number().over(equal)))


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate), and one more where the key's draw is below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / float(1 << 53)
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def mix_plan(docs: DataFrame, weights: Sequence[float], total: float, most: float,
             draws: int = 16) -> tuple[DataFrame, DataFrame]:
    """The mix as (documents, sources), both without texts.

    Documents: ``doc_id, source, size, copies``.  Sources: ``source,
    source_size, target, rate, seed``.  Each source's seed is that of ``draws``
    candidates whose documents come nearest its target, so small sources keep
    near it too; reruns choose alike.  Null sources are one source; rows with
    equal or no ids are drawn one by one.
    """
    sizes = _with_draw_key(docs.select(
        "doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("_text")),
        "_key", F.col("_text")).drop("_text").checkpoint()
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total, most)
    rated = sources.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"),
                                                  F.lit(0.0)))
    same = sizes["source"].eqNullSafe(rated["source"])
    drawn = sizes.join(rated, same).select(
        sizes["source"], "target", "source_size", "rate",
        *[(_copies(F.col("rate"), F.col("_key"), F.lit(i)) * F.col("size")).alias(f"_{i}")
          for i in range(draws)])
    totals = drawn.groupBy("source", "target", "source_size", "rate").agg(
        *[F.sum(f"_{i}").alias(f"_{i}") for i in range(draws)])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"_{i}") - F.col("target")).alias("off"), F.lit(i).alias("seed"))
        for i in range(draws)]))
    sources = totals.select("source", "source_size", "target", "rate",
                            nearest["seed"].alias("seed")).checkpoint()
    plan = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", sizes["source"], "size", "source_size", "target",
        _copies(F.col("rate"), F.col("_key"), F.col("seed")).alias("copies"))
    return plan, sources


def mix(docs: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    _, sources = mix_plan(docs, weights, total, most)
    key, rate = free_name(docs, "_key"), free_name(docs, "_mix")
    rates = sources.select(F.struct("source", "rate", "seed").alias(rate))
    if sources.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    keyed = _with_draw_key(docs, key, F.xxhash64("text"))
    copies = _copies(F.col(rate)["rate"], F.col(key), F.col(rate)["seed"])
    return (keyed.join(rates, keyed["source"].eqNullSafe(F.col(rate)["source"]))
            .withColumn(rate, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(docs.columns))

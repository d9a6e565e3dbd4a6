"""Merge policies: how rows that share a sort key fold into one when read.

Each policy is a pure DataFrame -> DataFrame function giving the table as a
merge-on-read engine would show it after compaction.  They are written as
grouped aggregations wherever the semantics allow, because aggregations are
partial (combined map-side before the shuffle): a key holding a third of all
rows then costs one small buffer per task instead of one huge sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def merge_latest(df: DataFrame, keys: Sequence[Column | str],
                 order: Sequence[Column | str]) -> DataFrame:
    """Replace-by-version: per key keep the row that is greatest in ``order``.

    ``order`` lists the version first, then the tie-breaks; all compare
    descending (greatest wins) and NULL is lowest.  Keys may be expressions.
    Implemented as ``max(struct(order..., rest of row))`` per key, a
    partial aggregate, so hot keys are combined before the shuffle.
    """
    key_cols = [c.alias(f"_k{i}") for i, c in enumerate(_cols(keys))]
    # Columns named in the order are carried once, as order fields; the rest of
    # the row follows them, so the aggregation buffer holds each value once.
    slots = {c: i for i, c in enumerate(order) if isinstance(c, str)}
    rest = [c for c in df.columns if c not in slots]
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))],
                    F.struct(*[F.col(c) for c in rest]).alias("_rest"))
    picked = df.groupBy(*key_cols).agg(F.max(rank).alias("_best"))
    return picked.select(*[(F.col(f"_best._o{slots[c]}") if c in slots
                            else F.col(f"_best._rest.{c}")).alias(c) for c in df.columns])


def _combine(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
             carry: Sequence[str]) -> DataFrame:
    """Aggregate per key; ``carry`` columns come together from the row greatest in them."""
    carried = [F.max(F.struct(*carry)).alias("_carry")] if carry else []
    merged = df.groupBy(*keys).agg(*aggs, *carried)
    return merged.select(*[c for c in merged.columns if c != "_carry"],
                         *[F.col(f"_carry.{c}") for c in carry])


def merge_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
              carry: Sequence[str] = ()) -> DataFrame:
    """Summing merge: sum the measures per key and drop keys whose sums are all 0.

    ``carry`` columns (neither key nor measure) come from the row that is
    greatest in them, compared in the order given.
    """
    sums = _combine(df, keys, [F.sum(m).cast(df.schema[m].dataType).alias(m) for m in measures],
                    carry)
    all_zero = None
    for m in measures:
        cond = F.coalesce(F.col(m), F.lit(0)) == 0
        all_zero = cond if all_zero is None else (all_zero & cond)
    return sums.filter(~all_zero)


def merge_aggregates(df: DataFrame, keys: Sequence[str], states: dict[str, str],
                     carry: Sequence[str] = ()) -> DataFrame:
    """Aggregating merge: combine partial states per key.

    ``states`` maps a column to its state kind: ``sum``, ``count`` (both
    added up), ``min`` or ``max``.  ``carry`` is as in ``merge_sum``.
    """
    combine = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    aggs = []
    for col, kind in states.items():
        if kind not in combine:
            raise ValueError(f"unknown aggregate state {kind!r}")
        aggs.append(combine[kind](col).cast(df.schema[col].dataType).alias(col))
    return _combine(df, keys, aggs, carry)


def average_of(sum_col: str, count_col: str) -> Column:
    """An average from sum and count states: a double, NULL when the count is 0."""
    return F.try_divide(F.col(sum_col).cast("double"), F.col(count_col).cast("double"))


def merge_collapse(df: DataFrame, keys: Sequence[str], sign: str,
                   order: Sequence[str]) -> DataFrame:
    """Collapsing merge: +1 and -1 rows cancel per key.

    Rows are ordered by ``order`` ascending; the last row is the greatest.
    With p rows of sign +1 and m of sign -1 the key keeps its last +1 row when
    p > m, or when p = m and the last row is +1; otherwise nothing.  Rows with
    another sign are ignored.  All of it is one partial aggregation.
    """
    rest = [c for c in df.columns if c not in keys]
    valid = df.filter(F.col(sign).isin(1, -1))
    positive = F.col(sign) == 1
    row = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in rest]).alias("_r"))
    merged = valid.groupBy(*keys).agg(
        F.count(F.when(positive, 1)).alias("_p"),
        F.count(F.when(~positive, 1)).alias("_m"),
        F.max(F.struct(*[F.col(c) for c in order], F.col(sign).alias("_s"))).alias("_last"),
        F.max(F.when(positive, row)).alias("_lastpos"))
    keep = ((F.col("_p") > F.col("_m"))
            | ((F.col("_p") == F.col("_m")) & (F.col("_last._s") == 1)))
    return merged.filter(keep).select(*keys, *[F.col(f"_lastpos._r.{c}").alias(c) for c in rest])


def count_before(values: DataFrame, group: Sequence[str], order: Sequence[str],
                 count: str) -> DataFrame:
    """Add ``_before``: the total ``count`` of rows in the same group that are greater in
    ``order`` (all columns compared descending).

    Exact and safe for a group holding a large share of the rows: the values
    are range-partitioned on (group, order descending), so a hot group spans
    several partitions; running sums are taken within each (partition,
    group), and each partition's offset comes from a window over per-partition
    totals (at most one row per partition for any group).  The ranged values
    are checkpointed so every later use sees the same partition assignment.
    """
    spark = values.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [*[F.col(c) for c in group], *[F.col(c).desc() for c in order]]
    ranged = (values.repartitionByRange(parts, *sort)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_pid", *group).orderBy(
        *[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)
    local = ranged.withColumn("_run", F.sum(count).over(within))
    totals = ranged.groupBy("_pid", *group).agg(F.sum(count).alias("_part"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part").over(earlier), F.lit(0)))
    return (local.join(offsets.select("_pid", *group, "_offset"), ["_pid", *group])
            .withColumn("_before", F.col("_offset") + F.col("_run") - F.col(count))
            .drop("_pid", "_run", "_offset"))


def merge_versioned_collapse(df: DataFrame, keys: Sequence[str], sign: str, version: str,
                             order: Sequence[str]) -> DataFrame:
    """Versioned collapsing merge: opposite signs cancel in pairs per (key, version).

    With p rows of sign +1 and m of sign -1 in a (key, version), the last
    p - m of its +1 rows in ascending ``order`` remain when p > m; unmatched
    -1 rows never remain.  Rows are first counted per distinct value (a
    partial aggregation); the number of +1 rows above each value comes from
    ``count_before``, which stays exact and balanced when one (key, version)
    holds most of the rows; equal values are re-expanded at the end.
    """
    group = [*keys, version]
    valid = df.filter(F.col(sign).isin(1, -1))
    balance = (valid.groupBy(*group)
               .agg((F.count(F.when(F.col(sign) == 1, 1))
                     - F.count(F.when(F.col(sign) == -1, 1))).alias("_k"))
               .filter(F.col("_k") > 0))
    rest = [c for c in df.columns if c not in group and c != sign]
    ranking = [*order, *[c for c in rest if c not in order]]
    values = (valid.filter(F.col(sign) == 1).groupBy(*group, *rest)
              .agg(F.count(F.lit(1)).alias("_n"))
              .join(balance, group, "left_semi"))
    ranked = count_before(values, group, ranking, "_n").join(balance, group)
    picked = (ranked.withColumn("_take", F.least(F.col("_n"), F.col("_k") - F.col("_before")))
              .filter(F.col("_take") > 0))
    return (picked.select(*[F.col(c) for c in df.columns if c != sign],
                          F.explode(F.sequence(F.lit(1), F.col("_take"))).alias("_copy"))
            .drop("_copy"))


def version_history(df: DataFrame, keys: Sequence[str], version: str, time: str,
                    order: Sequence[str]) -> DataFrame:
    """Every row that a replace-by-version read has shown, with the span in which it did.

    Adds ``valid_from`` (the row's ``time``) and ``valid_to`` (when another row
    took its place, NULL while it is current).  ``order`` is that of
    ``merge_latest``: ``version``, then ``time``, then tie-breaks.  Rows stored at
    the same time are merged first, so a key's window holds one row per load.
    """
    stored = merge_latest(df, [*keys, time], order)
    loads = Window.partitionBy(*keys).orderBy(time)
    newest = F.max(version).over(loads.rowsBetween(Window.unboundedPreceding, -1))
    shown = (stored.withColumn("_newest", newest)
             .filter(F.col("_newest").isNull() | (F.col(version) >= F.col("_newest")))
             .drop("_newest"))
    return (shown.withColumn("valid_from", F.col(time))
            .withColumn("valid_to", F.lead(time).over(loads)))


def dedupe_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key, the one smallest in ``order`` (deterministic)."""
    smallest = F.min(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))],
                              F.struct(*[F.col(c) for c in df.columns]).alias("_row")))
    return df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        smallest.alias("_best")).select("_best._row.*")

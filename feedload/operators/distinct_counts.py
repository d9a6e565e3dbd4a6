"""Distinct counts over rolling days from stored states, which merge without the rows behind them.

A state is a HyperLogLog sketch: its size is fixed, its estimate is within
about one percent, and the merged states of several days give what one sketch
of all their rows would.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.operators.relational import cross_join_series

PRECISION = 15  # 2^15 registers, about 0.6% standard error


def daily_states(rows: DataFrame, day: Column, values: Mapping[str, Column]) -> DataFrame:
    """One row per day: its number of ``events`` and a state for each of ``values``; nulls don't count."""
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.hll_sketch_agg(value, F.lit(PRECISION)).alias(name) for name, value in values.items()])


def estimate(state: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(state), F.lit(0)).cast("double")


def rolling_states(states: DataFrame, days: int, names: list[str]) -> DataFrame:
    """Per day of ``states``, the merged states of that day and the ``days`` - 1 before it.

    Every state is passed on to the days whose window it lies in, so the work is
    ``days`` sketches a day, in parallel.  Days without a state are part of windows but give no row.
    """
    passed_on = cross_join_series(states.select("day", *names), days).withColumn(
        "day", F.date_add("day", F.col("number").cast("int")))
    return (passed_on.join(states.select("day"), "day", "left_semi").groupBy("day")
            .agg(*[F.hll_union_agg(name).alias(name) for name in names]))

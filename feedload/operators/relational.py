"""Relational building blocks: projections, flags, sampling, joins, reshaping, UDFs.

These stay thin on purpose: each is the DataFrame expression a Spark user
would write, named for what it computes and given the NULL handling the
jobs need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def text_to_int(col: Column) -> Column:
    """Integer read from text after trimming spaces; NULL unless it is an integer."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def flag_when(cond: Column) -> Column:
    """A boolean flag that is false (never NULL) when the condition is NULL."""
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def fill_nulls(df: DataFrame, numbers=0, text: str = "") -> DataFrame:
    """Replace NULL in top-level numeric columns with ``numbers`` and text with ``text``.

    Struct, array and map columns are left as they are.
    """
    return df.fillna(numbers).fillna(text)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Repeatable sample independent of partitioning.

    A row is kept when the first 8 hex digits of MD5('<seed>:<key>'), read as
    an unsigned integer, are below ``fraction * 2**32``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.filter(h.cast("double") < F.lit(float(fraction) * 2 ** 32))


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows with no match; a NULL key matches nothing, so such rows are kept."""
    keys = right.select(F.col(right_key).alias("_rk")).distinct()
    return left.join(keys, left[left_key] == keys["_rk"], "left_anti")


def first_per_key(df: DataFrame, key: Column, order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """One row per key value (NULL being a value): the row smallest in ``order``."""
    best = F.min(F.struct(*[F.col(c) for c in order],
                          *[F.col(c).alias(f"_c_{c}") for c in columns if c not in order]))
    picked = df.groupBy(key.alias("_key")).agg(best.alias("_b"))
    return picked.select(F.col("_key"), *[
        F.col(f"_b.{c}" if c in order else f"_b._c_{c}").alias(c) for c in columns])


def union_by_name(*frames: DataFrame, dedupe: bool = True) -> DataFrame:
    """Union by column name, NULL for missing columns, then optional deduplication."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.distinct() if dedupe else out


def pivot_count(df: DataFrame, key: str, col: str, values: Sequence) -> DataFrame:
    """Count cross-tabulation with fixed pivot values and zeros for empty cells."""
    return df.groupBy(key).pivot(col, list(values)).count().fillna(0, subset=list(values))


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str,
            value: str) -> DataFrame:
    """Wide to long, keeping zero cells."""
    return df.unpivot(list(ids), list(cols), name, value)


def apply_udf(fn: Callable[..., pd.Series], return_type: str, *cols: Column) -> Column:
    """A vectorised Python function over columns (Arrow batches, not rows)."""
    return pandas_udf(fn, return_type)(*cols)


def add_as_text(a: pd.Series, b: pd.Series) -> pd.Series:
    """Row-wise a + b rendered as decimal text; NULL when either side is NULL."""
    total = a.astype("Int64") + b.astype("Int64")
    return total.astype("string").astype(object).where(total.notna(), None)


def sample_rows(df: DataFrame, fraction: float, seed: int = 42,
                key: str | None = None) -> DataFrame:
    """A seeded sample: Bernoulli per row, or by ``key`` independent of partitioning."""
    if key is not None:
        return hash_sample(df, key, fraction, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def left_join_defaults(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left equi-join where unmatched right columns take their type's default.

    Numbers become 0, text '' and booleans false, so comparisons against an
    unmatched row give a definite verdict instead of NULL.
    """
    joined = left.join(right, list(on), "left")
    defaults = {}
    for field in right.schema.fields:
        if field.name in on:
            continue
        name = field.dataType.typeName()
        if name in ("string",):
            defaults[field.name] = F.coalesce(F.col(field.name), F.lit(""))
        elif name == "boolean":
            defaults[field.name] = F.coalesce(F.col(field.name), F.lit(False))
        elif name in ("byte", "short", "integer", "long", "float", "double", "decimal"):
            defaults[field.name] = F.coalesce(F.col(field.name),
                                              F.lit(0).cast(field.dataType))
    return joined.withColumns(defaults) if defaults else joined


def cross_join_series(df: DataFrame, n: int) -> DataFrame:
    """Each row paired with the integers 0 to n-1 (column ``number``).

    Generated per row with ``explode(sequence(...))``: no join, and the
    output grows only with the rows and ``n``.
    """
    if n <= 0:
        return df.withColumn("number", F.lit(None).cast("bigint")).limit(0)
    return df.withColumn("number", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.lit(n - 1).cast("bigint"))))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: str) -> DataFrame:
    """Map each row to a new row with a pandas function over Arrow batches.

    For mappings a column expression cannot state; ``fn`` takes and returns
    a pandas DataFrame (one batch at a time, never a whole partition).
    """
    return df.mapInPandas(lambda batches: (fn(batch) for batch in batches), schema)

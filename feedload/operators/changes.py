"""What a load changed: only the rows that the next system needs to follow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before`` in one of ``fields``.

    Both hold one row per ``key``.  Adds ``change`` ('new' or 'changed') and
    ``changed_fields``, the differing fields in order (none for a new row).  Nulls
    equal each other and nothing else.
    """
    old = before.select(F.col(key), F.struct(*fields).alias("_old"))
    differing = F.filter(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col(f"_old.{name}")), F.lit(name)) for name in fields]),
        lambda name: name.isNotNull())
    is_new = F.col("_old").isNull()
    return (after.join(old, key, "left")
            .withColumn("change", F.when(is_new, "new").otherwise("changed"))
            .withColumn("changed_fields", F.when(is_new, F.array().cast("array<string>"))
                        .otherwise(differing))
            .filter(is_new | (F.size("changed_fields") > 0)).drop("_old"))

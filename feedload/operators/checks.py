"""Data-quality checks that aggregate on Spark and return a report with ``is_ok``.

Every check is one or two aggregations over the checked table; only the
report (a handful of rows) ever reaches the driver, through ``require_ok``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CheckFailed(RuntimeError):
    """A check report holds a false verdict (or is empty when that is not allowed)."""


def require_ok(report: DataFrame, allow_empty: bool = True, show: int = 20) -> None:
    """Raise ``CheckFailed`` when any ``is_ok`` is false (or NULL), or the report is empty.

    Only failing rows, at most ``show`` of them, are collected.
    """
    failing = report.filter(~F.coalesce(F.col("is_ok"), F.lit(False))).limit(show).collect()
    if failing:
        raise CheckFailed(f"{len(failing)}+ failing rows, e.g. {failing[:5]}")
    if not allow_empty and not report.limit(1).collect():
        raise CheckFailed("empty check report")


COMPARISONS = {
    "equal_to": lambda r, v, tol: (r >= v * (1 - tol)) & (r <= v * (1 + tol)) if tol else r == v,
    "greater_than": lambda r, v, tol: r > v,
    "geq_to": lambda r, v, tol: r >= v,
    "less_than": lambda r, v, tol: r < v,
    "leq_to": lambda r, v, tol: r <= v,
}


def _metric(col: str, check: str) -> Column:
    c = F.col(col)
    if check == "null_check":
        return F.count(F.lit(1)) - F.count(c)
    if check == "distinct_check":
        return F.count_distinct(c)
    if check == "unique_check":
        return F.count(c) - F.count_distinct(c)
    if check == "min":
        return F.min(c)
    if check == "max":
        return F.max(c)
    raise ValueError(f"unknown column check {check!r}")


def check_columns(df: DataFrame, column_mapping: Mapping[str, Mapping[str, Mapping]],
                  where: Column | None = None) -> DataFrame:
    """Column checks: per (column, check) a metric compared with a threshold.

    ``column_mapping`` is ``{column: {check: {comparison: value, 'tolerance': t}}}``
    with checks null_check, distinct_check, unique_check, min and max and
    comparisons equal_to, greater_than, geq_to, less_than and leq_to.  All
    metrics come from one aggregation; a NULL result fails.
    """
    source = df if where is None else df.filter(where)
    specs = [(col, check, rule) for col, checks in column_mapping.items()
             for check, rule in checks.items()]
    aggs = [_metric(col, check).cast("bigint").alias(f"m{i}")
            for i, (col, check, _) in enumerate(specs)]
    metrics = source.agg(*aggs)
    rows = []
    for i, (col, check, rule) in enumerate(specs):
        tol = float(rule.get("tolerance", 0) or 0)
        comparisons = [(k, v) for k, v in rule.items() if k != "tolerance"]
        result = F.col(f"m{i}")
        ok = F.lit(True)
        for name, value in comparisons:
            ok = ok & COMPARISONS[name](result, F.lit(value), tol)
        rows.append(F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check_name"),
                             result.alias("result"),
                             F.coalesce(ok, F.lit(False)).alias("is_ok")))
    return metrics.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_table(df: DataFrame, row_checks: Mapping[str, Column],
                aggregate_checks: Mapping[str, Column] | None = None) -> DataFrame:
    """Table checks: row predicates that must hold on every row, and aggregate ones.

    A row whose predicate is NULL fails.  ``failing`` counts failing rows
    (0 or 1 for an aggregate check).
    """
    aggs = [F.count(F.when(~F.coalesce(pred, F.lit(False)), 1)).alias(f"r{i}")
            for i, pred in enumerate(row_checks.values())]
    agg_items = list((aggregate_checks or {}).items())
    aggs += [F.when(F.coalesce(pred, F.lit(False)), 0).otherwise(1).alias(f"a{i}")
             for i, (_, pred) in enumerate(agg_items)]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("check_name"),
                     F.col(f"r{i}").cast("bigint").alias("failing"))
            for i, name in enumerate(row_checks)]
    rows += [F.struct(F.lit(name).alias("check_name"),
                      F.col(f"a{i}").cast("bigint").alias("failing"))
             for i, (name, _) in enumerate(agg_items)]
    return (counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .withColumn("is_ok", F.col("failing") == 0))


def truthy(col: Column, dtype: T.DataType) -> Column:
    """Truth of a value: not NULL, not zero, not empty (text) and not false."""
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(col != 0, F.lit(False))
    if isinstance(dtype, T.StringType):
        return F.coalesce(col != F.lit(""), F.lit(False))
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.coalesce(F.size(col) > 0, F.lit(False))
    return col.isNotNull()


def check_query(df: DataFrame) -> DataFrame:
    """The query's first row with ``is_ok``: every value truthy.

    An empty query result gives one row of NULLs that fails.
    """
    ok = F.lit(True)
    for field in df.schema.fields:
        ok = ok & truthy(F.col(field.name), field.dataType)
    # An aggregate always gives one row: the first row's values, or NULLs.
    first = df.limit(1).agg(*[F.first(c).alias(c) for c in df.columns])
    return first.select(*df.columns, F.coalesce(ok, F.lit(False)).alias("is_ok"))


def check_value(value: Column, pass_value: Column, tolerance: float | None = None) -> Column:
    """``value`` equals ``pass_value``, or lies within ``pass_value * (1 ± tolerance)``."""
    if not tolerance:
        return F.coalesce(value == pass_value, F.lit(False))
    low = pass_value * F.lit(1 - tolerance)
    high = pass_value * F.lit(1 + tolerance)
    return F.coalesce((value >= low) & (value <= high), F.lit(False))


def check_threshold(value: Column, low: Column, high: Column) -> Column:
    """A scalar within inclusive bounds; false when it is NULL."""
    return F.coalesce((value >= low) & (value <= high), F.lit(False))


def check_interval(df: DataFrame, date_col: Column, metric: Column, threshold: float,
                   days_back: int = -7, formula: str = "max_over_min",
                   ignore_zero: bool = True) -> DataFrame:
    """A metric on the latest day against ``days_back`` days earlier.

    The metric is aggregated per day (one row per day), then both days are
    picked with conditional aggregates.  ``max_over_min`` divides the greater
    value by the smaller; ``relative_diff`` is |cur - ref| / ref.  A zero on
    either side gives NULL ratio and, with ``ignore_zero``, a pass.
    """
    daily = df.groupBy(date_col.alias("_day")).agg(metric.alias("_v"))
    latest = daily.agg(F.max("_day")).first()[0]
    cur_day = F.lit(latest).cast("date")
    both = daily.agg(
        cur_day.alias("cur_date"),
        F.sum(F.when(F.col("_day") == cur_day, F.col("_v"))).alias("_cur"),
        F.sum(F.when(F.col("_day") == F.date_add(cur_day, days_back), F.col("_v")))
        .alias("_ref"))
    cur = F.coalesce(F.col("_cur"), F.lit(0)).cast("bigint")
    ref = F.coalesce(F.col("_ref"), F.lit(0)).cast("bigint")
    zero = (cur == 0) | (ref == 0)
    if formula == "max_over_min":
        ratio = F.greatest(cur, ref).cast("double") / F.least(cur, ref).cast("double")
    elif formula == "relative_diff":
        ratio = F.abs(cur - ref).cast("double") / ref.cast("double")
    else:
        raise ValueError("formula must be 'max_over_min' or 'relative_diff'")
    ratio = F.when(~zero, ratio)
    ok = F.when(zero, F.lit(ignore_zero)).otherwise(ratio < F.lit(threshold))
    return both.select(F.date_add("cur_date", days_back).alias("ref_date"), ref.alias("ref_value"),
                       "cur_date", cur.alias("cur_value"), ratio.alias("ratio"),
                       ok.alias("is_ok"))


def as_bool(value) -> bool:
    """Read a scalar as a condition: bool, a number (non-zero) or yes/no text."""
    if value is None:
        return False
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        return value != 0
    text = str(value).strip().lower()
    if text in ("true", "t", "yes", "y", "on", "1"):
        return True
    if text in ("false", "f", "no", "n", "off", "0", ""):
        return False
    raise ValueError(f"cannot read {value!r} as a condition")


def branch_on_query(condition: DataFrame, if_true: DataFrame, if_false: DataFrame) -> DataFrame:
    """Pick one of two datasets by a one-value query read as a boolean."""
    row = condition.limit(1).collect()
    return if_true if row and as_bool(row[0][0]) else if_false


def check_ready(df: DataFrame, is_failure: Column | None = None,
                is_success: Column | None = None) -> DataFrame:
    """One-row arrival status: 'failed', 'ready' or 'waiting'.

    ``is_failure`` and ``is_success`` are aggregate predicates; failure is
    tested first, and success defaults to a non-empty table.
    """
    failure = F.lit(False) if is_failure is None else F.coalesce(is_failure, F.lit(False))
    success = (F.count(F.lit(1)) > 0) if is_success is None else F.coalesce(is_success,
                                                                            F.lit(False))
    return df.agg(F.when(failure, F.lit("failed")).when(success, F.lit("ready"))
                  .otherwise(F.lit("waiting")).alias("status"))


def check_constraints(df: DataFrame, not_null: Sequence[str],
                      primary_key: Sequence[str]) -> DataFrame:
    """NOT NULL and primary-key violations, for storage that enforces neither.

    One row per not-null column (its null count), then 'key_null' (rows with
    a NULL key column) and 'key_duplicate' (key values held by more than one
    row), both for the key columns joined by commas.
    """
    key_name = ",".join(primary_key)
    any_null = F.lit(False)
    for c in primary_key:
        any_null = any_null | F.col(c).isNull()
    counts = df.agg(*[(F.count(F.lit(1)) - F.count(c)).alias(f"n{i}")
                      for i, c in enumerate(not_null)],
                    F.count(F.when(any_null, 1)).alias("key_null"))
    rows = [F.struct(F.lit("not_null").alias("kind"), F.lit(c).alias("columns"),
                     F.col(f"n{i}").cast("bigint").alias("violations"))
            for i, c in enumerate(not_null)]
    rows.append(F.struct(F.lit("key_null").alias("kind"), F.lit(key_name).alias("columns"),
                         F.col("key_null").cast("bigint").alias("violations")))
    per_key = df.groupBy(*primary_key).agg(F.count(F.lit(1)).alias("_n"))
    dupes = per_key.agg(F.lit("key_duplicate").alias("kind"), F.lit(key_name).alias("columns"),
                        F.count(F.when(F.col("_n") > 1, 1)).cast("bigint").alias("violations"))
    return (counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .unionByName(dupes))


def _temporary_views(spark: SparkSession) -> set[str]:
    return {r["viewName"] for r in spark.sql("SHOW VIEWS").collect() if r["isTemporary"]}


def run_sql(spark: SparkSession, statements: Sequence[str], params: Mapping | None = None,
            tables: Mapping[str, DataFrame] | None = None, conf: Mapping[str, str] | None = None
            ) -> DataFrame:
    """Run Spark SQL statements in order with bound parameters; return the last result.

    ``params`` bind ``:name`` markers.  ``tables`` are caller-supplied
    DataFrames registered as temporary views under their names for the run
    (each statement is analysed while they exist, so the returned DataFrame
    keeps working afterwards); views that the statements create go too.
    ``conf`` applies for the run only, so with it the result is computed at once.
    """
    if not statements:
        raise ValueError("no statements")
    previous, registered, before = {}, [], _temporary_views(spark)
    try:
        for key, value in (conf or {}).items():
            previous[key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        for name, frame in (tables or {}).items():
            frame.createOrReplaceTempView(name)
            registered.append(name)
        result = None
        for text in statements:
            used = {k: v for k, v in (params or {}).items() if f":{k}" in text}
            result = spark.sql(text, args=used or None)
        return result.checkpoint() if conf else result
    finally:
        for name in {*registered, *(_temporary_views(spark) - before)}:
            spark.catalog.dropTempView(name)
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

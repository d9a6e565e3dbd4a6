"""Feed specs: how each feed is unpacked, loaded and merged.

A spec row names the feed, its target, the load mode, key columns, merge
policy with version and sign columns, the payload fields and types, and
whether the input check, output check and consumption run.  The spec table
has one row per feed, so it is small and fixed; it is validated with
DataFrame expressions and then read on the driver to plan the loads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.functions.json import SPARK_TYPES
from feedload.operators.merge import (merge_aggregates, merge_collapse, merge_latest,
                                      merge_sum, merge_versioned_collapse)

MODES = ["optimize", "drop", "delete", "truncate"]
POLICIES = ["replacing", "summing", "aggregating", "collapsing", "versioned_collapsing"]
FIELD_TYPES = list(SPARK_TYPES)
# Names a key, version or sign column may use besides the payload fields.
ENVELOPE_NAMES = ["wf_key", "wf_id", "insert_time", "manifest_wf_key"]


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    target: str
    mode: str | None = None
    key_cols: tuple[str, ...] = ()
    merge_policy: str | None = None
    version_col: str | None = None
    sign_col: str | None = None
    fields: tuple[tuple[str, str], ...] = ()
    check_in: bool = True
    check_out: bool = True
    consume: bool = True
    tiebreak: tuple[str, ...] = field(default=())

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def columns(self) -> list[str]:
        """Target layout: insert_time, the payload fields, wf_key, wf_id."""
        return ["insert_time", *self.field_names, "wf_key", "wf_id"]

    def schema_ddl(self) -> str:
        cols = [("insert_time", "timestamp_ntz"),
                *[(n, SPARK_TYPES[t]) for n, t in self.fields],
                ("wf_key", "string"), ("wf_id", "bigint")]
        return ", ".join(f"`{n}` {t}" for n, t in cols)

    def merge_order(self) -> list[str]:
        """Version first, then tie-breaks: explicit, else load time, fields and slice key."""
        if self.tiebreak:
            rest = list(self.tiebreak)
        else:
            rest = ["insert_time", *[f for f in self.field_names if f not in self.key_cols],
                    "wf_key"]
        head = [self.version_col] if self.version_col else []
        return head + [c for c in rest if c not in head]

    def policy(self) -> Callable[[DataFrame], DataFrame]:
        """The merge policy as a function of the stored rows."""
        keys = list(self.key_cols)
        others = [f for f in self.field_names if f not in keys]
        if self.merge_policy == "replacing":
            return lambda df: merge_latest(df, keys, self.merge_order())
        if self.merge_policy == "summing":
            measures = [n for n, t in self.fields if t in ("long", "int") and n not in keys]
            return lambda df: merge_sum(df, keys, measures, _carried(df, keys, measures)
                                        ).select(*df.columns)
        if self.merge_policy == "aggregating":
            # Partial states by name: min_* and max_* combine by min and max, others add up.
            states = {n: ("min" if n.startswith("min_") else "max" if n.startswith("max_")
                          else "sum") for n, t in self.fields
                      if t in ("long", "int") and n not in keys}
            return lambda df: merge_aggregates(df, keys, states, _carried(df, keys, states)
                                               ).select(*df.columns)
        if self.merge_policy == "collapsing":
            order = [self.version_col or "wf_id",
                     *[c for c in others if c != self.sign_col]]
            return lambda df: merge_collapse(df, keys, self.sign_col, order).select(*df.columns)
        if self.merge_policy == "versioned_collapsing":
            order = ["wf_id", *[c for c in others if c not in (self.sign_col, self.version_col)]]
            return lambda df: _versioned(df, keys, self.sign_col, self.version_col, order)
        raise ValueError(f"unknown merge policy {self.merge_policy!r}")


def _carried(df: DataFrame, keys, measures) -> list[str]:
    """Columns that a summing or aggregating merge neither groups nor combines, newest load first."""
    first = ["insert_time", "wf_id", "wf_key"]
    rest = [c for c in df.columns if c not in keys and c not in measures]
    return [c for c in first if c in rest] + [c for c in rest if c not in first]


def _versioned(df, keys, sign, version, order):
    merged = merge_versioned_collapse(df.select(*keys, version, sign, *[c for c in df.columns
                                                                       if c not in keys
                                                                       and c not in (sign,
                                                                                     version)]),
                                      keys, sign, version, order)
    return merged.withColumn(sign, F.lit(1).cast(df.schema[sign].dataType)).select(*df.columns)


def spec_from_row(row) -> FeedSpec:
    names = list(row["field_names"] or [])
    types = list(row["field_types"] or [])
    return FeedSpec(feed=row["feed"], target=row["target"], mode=row["mode"],
                    key_cols=tuple(row["key_cols"] or ()), merge_policy=row["merge_policy"],
                    version_col=row["version_col"], sign_col=row["sign_col"],
                    fields=tuple(zip(names, types)), check_in=bool(row["check_in"]),
                    check_out=bool(row["check_out"]), consume=bool(row["consume"]))


def read_specs(specs: DataFrame) -> dict[str, FeedSpec]:
    """Collect the spec table (one row per feed, a fixed small table) into FeedSpecs."""
    return {row["feed"]: spec_from_row(row) for row in specs.collect()}


def spec_problems(specs: DataFrame) -> DataFrame:
    """Problems of each spec row, one row per (feed, problem), before any write.

    Unknown mode or policy, a policy on a mode that does not compact (or a
    compaction without policy), missing sign or version for collapsing
    policies, missing keys for slice modes, key/version/sign names that are
    neither payload fields nor envelope columns, and field lists whose names
    and types do not line up or use an unknown type.
    """
    mode, policy = F.col("mode"), F.col("merge_policy")
    names = F.coalesce(F.col("field_names"), F.array().cast("array<string>"))
    types = F.coalesce(F.col("field_types"), F.array().cast("array<string>"))
    keys = F.coalesce(F.col("key_cols"), F.array().cast("array<string>"))
    allowed = F.array_union(names, F.array(*[F.lit(n) for n in ENVELOPE_NAMES]))
    referenced = F.concat(keys, F.filter(F.array(F.col("version_col"), F.col("sign_col")),
                                         lambda c: c.isNotNull()))
    collapsing = policy.isin("collapsing", "versioned_collapsing")
    checks = [
        ("unknown_mode", mode.isNotNull() & ~mode.isin(*MODES)),
        ("unknown_policy", policy.isNotNull() & ~policy.isin(*POLICIES)),
        ("policy_mode_mismatch",
         (policy.isNotNull() & (mode.isNull() | (mode != F.lit("optimize"))))
         | ((mode == F.lit("optimize")) & policy.isNull())),
        ("missing_sign", collapsing & F.col("sign_col").isNull()),
        ("missing_version", (policy == F.lit("versioned_collapsing"))
         & F.col("version_col").isNull()),
        ("missing_key", mode.isin("drop", "delete") & (F.size(keys) == 0)),
        ("unknown_column", F.exists(referenced, lambda c: ~F.array_contains(allowed, c))),
        ("field_mismatch", (F.size(names) != F.size(types))
         | F.exists(types, lambda t: ~t.isin(*FIELD_TYPES))),
    ]
    found = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (specs.select("feed", F.explode(found).alias("problem"))
            .filter(F.col("problem").isNotNull()))


def target_schemas(specs: DataFrame) -> DataFrame:
    """Each target's column layout from its spec: position, name and Spark type."""
    names = F.concat(F.array(F.lit("insert_time")), F.col("field_names"),
                     F.array(F.lit("wf_key"), F.lit("wf_id")))
    mapping = F.create_map(*[x for k, v in SPARK_TYPES.items() for x in (F.lit(k), F.lit(v))])
    types = F.concat(F.array(F.lit("timestamp_ntz")),
                     F.transform("field_types", lambda t: F.element_at(mapping, t)),
                     F.array(F.lit("string"), F.lit("bigint")))
    return (specs.select("feed", "target", F.posexplode(F.arrays_zip(
        names.alias("n"), types.alias("t"))).alias("pos", "c"))
            .select("feed", "target", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("c.n").alias("column_name"), F.col("c.t").alias("spark_type")))

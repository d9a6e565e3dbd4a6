"""Load modes as pure functions: the target's next state from its rows and the incoming rows.

The writers in ``feedload.sources.store`` persist these states safely; here
only the relational meaning of each mode is defined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("optimize", "drop", "delete", "truncate", None)


def load_append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append: every stored row plus every incoming row; a repeated load duplicates."""
    return target.unionByName(rows.select(*target.columns))


def load_truncate(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Truncate: exactly the incoming rows."""
    return rows.select(*target.columns)


def staged_keys(rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Distinct slice keys of the incoming rows (small: one row per slice)."""
    keys = [key] if isinstance(key, str) else list(key)
    return rows.select(*keys).distinct()


def load_delete_insert(target: DataFrame, rows: DataFrame,
                       key: str | Sequence[str] = "wf_key") -> DataFrame:
    """Delete-and-insert: stored rows whose key is not staged, plus the incoming rows.

    Keys compare exactly, the empty key being an ordinary value.  Stored rows
    are removed with one anti-join against the distinct staged keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(staged_keys(rows, keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(rows.select(*target.columns))


def reject_empty_keys(rows: DataFrame,
                      key: Column | str = "wf_key") -> tuple[DataFrame, DataFrame]:
    """Split incoming rows into (accepted, rejected) on an empty or NULL slice key."""
    key = F.col(key) if isinstance(key, str) else key
    empty = F.coalesce(key.cast("string") == F.lit(""), F.lit(True))
    return rows.filter(~empty), rows.filter(empty)


def load_replace_partitions(target: DataFrame, rows: DataFrame,
                            key: str = "wf_key") -> DataFrame:
    """Partition replace: every staged slice replaces that whole slice of the target.

    Rows with an empty key are rejected first (they cannot name a partition).
    Clearing happens once, so two staged batches of one slice both survive.
    """
    accepted, _ = reject_empty_keys(rows, key)
    return load_delete_insert(target, accepted, key)


def load_compact(target: DataFrame, rows: DataFrame,
                 policy: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Compaction: insert, then fold the stored rows with the merge policy."""
    return policy(target.unionByName(rows.select(*target.columns)))


def load_rows(mode: str | None, target: DataFrame, rows: DataFrame,
              key: str | Sequence[str] = "wf_key",
              policy: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Dispatch on a spec's mode; an unknown mode fails before anything is computed."""
    if mode is None:
        return load_append(target, rows)
    if mode == "truncate":
        return load_truncate(target, rows)
    if mode == "drop":
        return load_replace_partitions(target, rows, key if isinstance(key, str) else key[0])
    if mode == "delete":
        return load_delete_insert(target, rows, key)
    if mode == "optimize":
        if policy is None:
            raise ValueError("mode 'optimize' needs a merge policy")
        return load_compact(target, rows, policy)
    raise ValueError(f"unknown load mode {mode!r}")


def cast_like(col: Column, target: DataFrame, name: str) -> Column:
    """Cast a column to the type another frame's column has."""
    return col.cast(target.schema[name].dataType)

"""The load ledger: registering manifests, auditing loads and summarising targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload import AUDITED, CONTROL_FEED, DECLARED
from feedload.functions.json import json_field, parse_doc
from feedload.functions.text import (byte_length, json_string_object, ntz_literal, ntz_text,
                                     row_text)
from feedload.operators.envelope import control_rows, with_manifest
from feedload.operators.merge import merge_latest

LEDGER_COLUMNS = ["insert_time", "type", "wf_name", "cnt", "sum_len", "wf_data", "wf_key",
                  "wf_id"]
ARCHIVE_COLUMNS = ["insert_time", "wf_id", "wf_name", "wf_key", "wf_data"]
RECEIPT_FEED = "_CH_EXCHANGE"


def _ts(value) -> Column:
    return value if isinstance(value, Column) else ntz_literal(value)


def manifest_ledger_rows(env: DataFrame, load_ts) -> DataFrame:
    """Staged control rows as declared ledger rows stamped ``load_ts``.

    ``wf_name``, ``cnt`` and ``sum_len`` come from the payload (0 or '' when
    missing or unreadable); payload, seal key and batch id are kept.
    """
    parsed = with_manifest(control_rows(env), "default", "m_wf_name", "m_cnt", "m_sum_len")
    return parsed.select(_ts(load_ts).alias("insert_time"), F.lit(DECLARED).alias("type"),
                         F.col("m_wf_name").alias("wf_name"), F.col("m_cnt").alias("cnt"),
                         F.col("m_sum_len").alias("sum_len"), "wf_data", "wf_key", "wf_id")


def merge_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger read with its replace-by-newest merge.

    One row per (batch, feed, key, type, payload slice key or ''), keeping the
    newest ``insert_time``; ties keep the greatest payload, count and length.
    """
    slice_key = json_field(parse_doc("wf_data"), "wf_key", "string")
    return merge_latest(ledger.select(*LEDGER_COLUMNS),
                        keys=["wf_id", "wf_name", "wf_key", "type", slice_key],
                        order=["insert_time", "wf_data", "cnt", "sum_len"])


def register_manifest(env: DataFrame, ledger: DataFrame, load_ts) -> tuple[DataFrame, DataFrame]:
    """Register staged manifests: (new ledger rows, the ledger's next merged state)."""
    new_rows = manifest_ledger_rows(env, load_ts)
    return new_rows, merge_ledger(ledger.select(*LEDGER_COLUMNS).unionByName(new_rows))


def audit_rows(loaded: DataFrame, feed: str, load_ts, elapsed: str = "0",
               columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Audit rows for one load: per (batch, slice) of the loaded rows.

    ``loaded`` holds this load's rows in the target's layout.  Rows of several
    loads are audited at once without a ``load_ts``, each under its own load time;
    ``by`` names further columns that tell loads apart, and are kept.  The length of
    a row is the byte length of its columns concatenated without separators
    (timestamps to the second, NULL as nothing).  The payload holds the
    smallest and greatest length and the elapsed time as text.
    """
    length = byte_length(row_text(loaded, list(columns) if columns else None))
    time = F.col("insert_time") if load_ts is None else _ts(load_ts)
    per_slice = (loaded.select("wf_id", "wf_key", *by, time.alias("insert_time"), length.alias("_len"))
                 .groupBy("wf_id", "wf_key", *by, "insert_time")
                 .agg(F.count(F.lit(1)).alias("cnt"), F.sum("_len").cast("bigint").alias("sum_len"),
                      F.min("_len").alias("_min"), F.max("_len").alias("_max")))
    payload = json_string_object(("min_len", F.col("_min")), ("max_len", F.col("_max")),
                                 ("time", F.lit(elapsed)))
    return per_slice.select("insert_time", F.lit(AUDITED).alias("type"),
                            F.lit(feed).alias("wf_name"), "cnt", "sum_len",
                            payload.alias("wf_data"), "wf_key", "wf_id", *by)


def load_summary(target: DataFrame, load_ts) -> DataFrame:
    """Two rows, 'now' (rows stamped ``load_ts``) then 'all': count and id and time ranges.

    One pass over the target with conditional aggregates, then ``stack``.
    """
    now = F.col("insert_time") == _ts(load_ts)
    agg = target.agg(
        F.count(F.when(now, 1)).alias("n_cnt"),
        F.min(F.when(now, F.col("wf_id"))).alias("n_min_ctl"),
        F.max(F.when(now, F.col("wf_id"))).alias("n_max_ctl"),
        F.min(F.when(now, F.col("insert_time"))).alias("n_min_its"),
        F.max(F.when(now, F.col("insert_time"))).alias("n_max_its"),
        F.count(F.lit(1)).alias("a_cnt"), F.min("wf_id").alias("a_min_ctl"),
        F.max("wf_id").alias("a_max_ctl"), F.min("insert_time").alias("a_min_its"),
        F.max("insert_time").alias("a_max_its"))
    return agg.selectExpr(
        "stack(2, 'now', n_cnt, n_min_ctl, n_max_ctl, n_min_its, n_max_its, "
        "'all', a_cnt, a_min_ctl, a_max_ctl, a_min_its, a_max_its) "
        "as (type, row_cnt, min_ctl, max_ctl, min_its, max_its)")


def archive_manifest(env: DataFrame, load_ts, elapsed: str = "0",
                     source: str = "exchange") -> DataFrame:
    """Older ledger variant: distinct raw control rows plus one receipt per (batch, seal key).

    Receipts name ``_CH_EXCHANGE`` and carry the load time as their key; the
    payload holds count and byte lengths of the group's manifests, all as
    JSON strings.
    """
    raw = control_rows(env).select("wf_id", "wf_name", "wf_key", "wf_data").distinct()
    archived = raw.select(_ts(load_ts).alias("insert_time"), "wf_id", "wf_name", "wf_key",
                          "wf_data")
    length = byte_length("wf_data")
    receipts = (raw.groupBy("wf_id", "wf_key")
                .agg(F.count(F.lit(1)).alias("_cnt"), F.sum(length).alias("_sum"),
                     F.min(length).alias("_min"), F.max(length).alias("_max")))
    payload = json_string_object(
        ("wf_name", F.lit(CONTROL_FEED)), ("wf_key", F.col("wf_key")), ("cnt", F.col("_cnt")),
        ("sum_len", F.col("_sum")), ("min_len", F.col("_min")), ("max_len", F.col("_max")),
        ("time", F.lit(elapsed)), ("source", F.lit(source)), ("type", F.lit(AUDITED)))
    receipt_rows = receipts.select(
        _ts(load_ts).alias("insert_time"), "wf_id", F.lit(RECEIPT_FEED).alias("wf_name"),
        ntz_text(_ts(load_ts)).alias("wf_key"), payload.alias("wf_data"))
    return archived.unionByName(receipt_rows)


def check_output(merged: DataFrame, ledger: DataFrame, feed: str, load_ts) -> DataFrame:
    """The newest batch stamped ``load_ts`` in the merged target against its declared count.

    ``row_cnt`` counts that batch's merged rows, ``key_cnt`` its distinct
    slice keys; ``chk_cnt`` sums the distinct declared (slice, count) pairs
    of the batch in the ledger, 0 when none.  No row when nothing carries
    ``load_ts``.
    """
    loaded = merged.filter(F.col("insert_time") == _ts(load_ts))
    return check_outputs(loaded, ledger, feed).drop("insert_time")


def check_outputs(loaded: DataFrame, ledger: DataFrame, feed: str) -> DataFrame:
    """``check_output`` for the rows of several loads: one row per ``insert_time``."""
    per_batch = (loaded.groupBy("insert_time", "wf_id", "wf_key").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("insert_time", "wf_id").agg(F.sum("_n").cast("bigint").alias("row_cnt"),
                                                      F.count(F.lit(1)).alias("key_cnt")))
    newest = per_batch.groupBy("insert_time").agg(
        F.max(F.struct("wf_id", "row_cnt", "key_cnt")).alias("_b")).select("insert_time", "_b.*")
    declared = (with_manifest(ledger.filter((F.col("type") == F.lit(DECLARED))
                                            & (F.col("wf_name") == F.lit(feed))),
                              "default", "m_wf_key")
                .select("wf_id", "m_wf_key", "cnt").distinct()
                .groupBy("wf_id").agg(F.sum("cnt").cast("bigint").alias("_decl")))
    out = newest.join(declared, "wf_id", "left")
    chk = F.coalesce(F.col("_decl"), F.lit(0)).cast("bigint")
    return out.select("insert_time", (F.col("row_cnt") == chk).alias("is_ok"), "wf_id", "key_cnt",
                      "row_cnt", chk.alias("chk_cnt"))


__all__ = ["LEDGER_COLUMNS", "manifest_ledger_rows", "merge_ledger", "register_manifest",
           "audit_rows", "load_summary", "archive_manifest", "check_output", "check_outputs"]

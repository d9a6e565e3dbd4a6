"""Load jobs: feeds loaded into their targets in a fresh store, then read back.

Each job opens a store under the session's shared checkpoint folder, holding
the given staging, ledger and (where the feed has one) stored target rows,
runs the loader with real writes, and returns the target as it reads after
the run.  The gates run in report mode: every check is evaluated, and the
returned rows are those of the load with the gates open.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload import CONTROL_FEED
from feedload.plans.context import (POSTINGS_COLUMNS, POSTINGS_FEED, POSTINGS_FIELDS,
                                    POSTINGS_ORDER, next_load_time, table)
from feedload.plans.feeds import FeedSpec, read_specs
from feedload.plans.loader import load_feed, open_store, replay_batches, run_exchange as run_import
from feedload.session import new_run_dir
from feedload.sources.store import BY_WRITE, TableStore
from feedload.sources.tables import ddl

POSTINGS_TARGET = "gp_gl_postings"


def _specs(spark: SparkSession, folder: str) -> dict[str, FeedSpec]:
    specs = read_specs(table(spark, folder, "feed_specs"))
    postings = specs.get(POSTINGS_FEED)
    if postings is not None:
        specs[POSTINGS_FEED] = dataclasses.replace(postings, tiebreak=POSTINGS_ORDER[1:])
    return specs


def _store(spark: SparkSession, folder: str, purpose: str,
           postings_partitions: Sequence[str] | None = None,
           feeds: list[str] | None = None) -> TableStore:
    """A store seeded with staging, the ledger and (optionally) the postings target.

    With ``feeds``, staging holds only those feeds and the control feed: a
    single-feed load never reads other feeds' partitions, so they need not
    be copied.
    """
    targets = None
    if postings_partitions is not None:
        targets = {POSTINGS_TARGET: (table(spark, folder, "postings"), postings_partitions)}
    staging = table(spark, folder, "exchange")
    if feeds is not None:
        staging = staging.filter(F.col("wf_name").isin(*feeds, CONTROL_FEED))
    return open_store(spark, new_run_dir(spark, purpose), staging,
                      table(spark, folder, "ledger"), targets)


def _load_time(spark: SparkSession, folder: str):
    return next_load_time(table(spark, folder, "ledger"), table(spark, folder, "postings"))


def _target(store: TableStore, spec: FeedSpec) -> DataFrame:
    return store.read(spec.target).select(*spec.columns)


def _postings_load(spark: SparkSession, folder: str, purpose: str, **changes) -> DataFrame:
    """Load gl_postings into the stored postings target with a changed mode."""
    spec = dataclasses.replace(_specs(spark, folder)[POSTINGS_FEED], **changes)
    parts = {"drop": ["wf_key"], "truncate": []}.get(spec.mode, BY_WRITE)
    store = _store(spark, folder, purpose, postings_partitions=parts, feeds=[POSTINGS_FEED])
    load_feed(store, spec, _load_time(spark, folder), gates="report")
    return _target(store, spec)


def load_postings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of gl_postings: the postings target's next state, newest batch per posting."""
    spec = _specs(spark, folder)[POSTINGS_FEED]
    store = _store(spark, folder, "load_postings_upsert", postings_partitions=BY_WRITE,
                   feeds=[POSTINGS_FEED])
    result = load_feed(store, spec, _load_time(spark, folder), gates="report")
    return result.state.select(*POSTINGS_COLUMNS)


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append-mode load of gl_postings: every stored row plus every incoming row."""
    return _postings_load(spark, folder, "load_append", mode=None, merge_policy=None)


def load_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate-mode load of gl_postings: exactly this load's rows."""
    return _postings_load(spark, folder, "load_truncate", mode="truncate", merge_policy=None)


def load_replace_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partition-replace load of gl_postings on the slice key."""
    return _postings_load(spark, folder, "load_replace_partitions", mode="drop",
                          merge_policy=None, key_cols=("wf_key",))


def load_replace_batches(spark: SparkSession, folder: str,
                         load_ts: dt.datetime = dt.datetime(2025, 3, 1)) -> DataFrame:
    """Arriving gl_postings batches put in the place of the same batches of the postings target."""
    spec = FeedSpec(POSTINGS_FEED, POSTINGS_TARGET, "drop", ("wf_id",), fields=POSTINGS_FIELDS)
    arrived = table(spark, folder, "inbox").filter(F.col("wf_name") == F.lit(POSTINGS_FEED))
    store = open_store(spark, new_run_dir(spark, "load_replace_batches"), arrived,
                       spark.createDataFrame([], ddl("ledger")),
                       {POSTINGS_TARGET: (table(spark, folder, "postings"), ["wf_id"])})
    load_feed(store, spec, load_ts, gates="off")
    return _target(store, spec)


def load_delete_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Delete-and-insert load of gl_postings on the slice key, without partitions."""
    return _postings_load(spark, folder, "load_delete_insert", mode="delete", merge_policy=None,
                          key_cols=("wf_key",))


def _feed_load(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    spec = _specs(spark, folder)[feed]
    store = _store(spark, folder, f"load_{feed}", feeds=[feed])
    load_feed(store, spec, _load_time(spark, folder), gates="report")
    return _target(store, spec)


def load_audit_append(spark: SparkSession, folder: str) -> DataFrame:
    """The audit_trail feed appended to its (new) target."""
    return _feed_load(spark, folder, "audit_trail")


def load_cost_centers_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """The cost_centers feed loaded by truncate; staging keeps its rows."""
    return _feed_load(spark, folder, "cost_centers")


def load_timesheets_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The timesheets feed loaded by slice replacement into a partitioned target."""
    return _feed_load(spark, folder, "timesheets")


def load_payroll_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The payroll_lines feed loaded by delete-and-insert on its monthly slice key."""
    return _feed_load(spark, folder, "payroll_lines")


def load_fx_rates_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The fx_rates feed loaded by slice replacement; rows with an empty slice key are refused."""
    return _feed_load(spark, folder, "fx_rates")


def load_leave_requests_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The leave_requests feed loaded by delete-and-insert; its spec has no output check."""
    return _feed_load(spark, folder, "leave_requests")


def _compacted(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Load a compacting feed into its new target and read the merged state."""
    spec = _specs(spark, folder)[feed]
    store = _store(spark, folder, f"load_{feed}", feeds=[feed])
    result = load_feed(store, spec, _load_time(spark, folder), gates="report")
    return result.state.select(*spec.columns)


def load_employees_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """hr_employees compacted by replace-by-version: newest batch per employee id."""
    return _compacted(spark, folder, "hr_employees")


def load_page_counters_compact(spark: SparkSession, folder: str) -> DataFrame:
    """page_counters compacted by summing per page and day."""
    return _compacted(spark, folder, "page_counters")


def load_latency_compact(spark: SparkSession, folder: str) -> DataFrame:
    """latency_states compacted by combining partial aggregates per service and day."""
    return _compacted(spark, folder, "latency_states")


def load_stock_compact(spark: SparkSession, folder: str) -> DataFrame:
    """stock_moves compacted by collapsing +1 and -1 rows per SKU and warehouse."""
    return _compacted(spark, folder, "stock_moves")


def load_balances_compact(spark: SparkSession, folder: str) -> DataFrame:
    """account_balances compacted by versioned collapsing per account and version."""
    return _compacted(spark, folder, "account_balances")


def payroll_batch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """payroll_lines batches loaded one at a time in batch order by delete-and-insert."""
    spec = _specs(spark, folder)["payroll_lines"]
    store = _store(spark, folder, "payroll_batch_replay", feeds=["payroll_lines"])
    replay_batches(store, spec, _load_time(spark, folder), gates="report")
    return _target(store, spec)


def import_all(spark: SparkSession, folder: str, purpose: str
               ) -> tuple[TableStore, dict[str, FeedSpec], dt.datetime, DataFrame]:
    """Import all feeds into a fresh store; returns it, the specs, the load time and the report."""
    specs, load_ts = _specs(spark, folder), _load_time(spark, folder)
    store = _store(spark, folder, purpose, postings_partitions=BY_WRITE)
    report = run_import(store, specs, table(spark, folder, "feed_specs"), load_ts,
                        gates="report", on_spec_problem="skip")
    return store, specs, load_ts, report


def run_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """The whole import over staging, ledger and the postings target: one row per feed.

    A feed whose spec has a problem is refused before any write of its own;
    the other feeds load.  Gates run in report mode and their failing
    counts appear in the report.
    """
    return import_all(spark, folder, "run_exchange")[3]


__all__ = ["load_postings_upsert", "load_append", "load_truncate", "load_replace_partitions",
           "load_replace_batches", "load_delete_insert", "load_audit_append", "load_cost_centers_truncate",
           "load_timesheets_replace", "load_payroll_delete", "load_fx_rates_replace",
           "load_leave_requests_delete", "load_employees_upsert",
           "load_page_counters_compact", "load_latency_compact", "load_stock_compact",
           "load_balances_compact", "payroll_batch_replay",
           "import_all", "run_exchange"]

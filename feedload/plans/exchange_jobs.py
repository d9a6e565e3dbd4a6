"""Jobs over staging and the ledger: manifests, reconciliation and reports.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Reports only read; the jobs that consume staging, archive
manifests, quarantine payloads or create targets write into a fresh store
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.text import ntz_literal
from feedload import AUDITED, CONTROL_FEED
from feedload.operators import envelope, ledger as ledger_ops, reconcile
from feedload.operators.merge import merge_latest, version_history
from feedload.operators.unpack import payload_defects as find_defects, unpack_payload
from feedload.plans.context import (POSTINGS_COLUMNS, POSTINGS_FEED, POSTINGS_FIELDS,
                                    POSTINGS_ORDER, latest_load_time, next_load_time, table)
from feedload.functions.json import SPARK_TYPES
from feedload.operators.envelope import control_rows
from feedload.plans.feeds import read_specs, spec_problems, target_schemas as layouts
from feedload.plans.loader import (LEDGER, STAGING, open_store, register_manifests,
                                   staged_batches, staged_writes, take_batches)
from feedload.session import new_run_dir
from feedload.sources.store import TableStore
from feedload.sources.tables import ddl


def build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """What staging holds per batch, feed and slice: rows and payload bytes."""
    return envelope.build_manifest(table(spark, folder, "exchange"))


def check_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged batch with a batch manifest: declared manifest rows against feeds present."""
    return reconcile.check_batches(table(spark, folder, "exchange"))


def check_input(spark: SparkSession, folder: str) -> DataFrame:
    """Which slices of which feeds arrived incomplete, against staged and ledger manifests."""
    return reconcile.check_input(table(spark, folder, "exchange"), table(spark, folder, "ledger"))


def check_input_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payload byte totals and extremes per slice against the manifests."""
    return reconcile.check_input_lengths(table(spark, folder, "exchange"))


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, batch id range and slice key range of staging."""
    return reconcile.staging_profile(table(spark, folder, "exchange"))


def route_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Staged data feeds with whether a spec handles them, and its mode."""
    return reconcile.route_feeds(table(spark, folder, "exchange"),
                                 table(spark, folder, "feed_specs"))


def resume_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged batch: check, resume from the ledger's manifests, or hold."""
    return reconcile.resume_state(table(spark, folder, "exchange"), table(spark, folder, "ledger"))


def staging_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged data rows present more than once."""
    return reconcile.staging_duplicates(table(spark, folder, "exchange"))


def late_slices(spark: SparkSession, folder: str, max_lag_days: int = 3) -> DataFrame:
    """Staged daily slices sealed more than ``max_lag_days`` after their date."""
    return reconcile.late_slices(table(spark, folder, "exchange"), table(spark, folder, "ledger"),
                                 max_lag_days)


def missing_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Days without a slice per daily feed across staging and ledger history."""
    return reconcile.missing_slices(table(spark, folder, "exchange"),
                                    table(spark, folder, "ledger"))


def ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against audited counts per ledger slice."""
    return reconcile.ledger_reconcile(table(spark, folder, "ledger"))


QUARANTINE_DDL = ("wf_id bigint, wf_name string, wf_key string, wf_data string, "
                  "defect string, field string, copies bigint")


def payload_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payloads their feed's spec cannot read, written to a quarantine table."""
    specs = read_specs(table(spark, folder, "feed_specs"))
    feeds = {name: spec.fields for name, spec in specs.items() if name != CONTROL_FEED}
    store = TableStore(spark, new_run_dir(spark, "payload_defects"))
    store.create("quarantine", QUARANTINE_DDL)
    store.append("quarantine", find_defects(table(spark, folder, "exchange"), feeds))
    return store.read("quarantine")


def validate_feed_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the feed specs that must stop a run before any write."""
    return spec_problems(table(spark, folder, "feed_specs"))


def target_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed target's column layout from its spec; every target is created empty."""
    spec_table = table(spark, folder, "feed_specs")
    store = TableStore(spark, new_run_dir(spark, "target_schemas"))
    for spec in read_specs(spec_table).values():
        if all(t in SPARK_TYPES for _, t in spec.fields) and _identifier(spec.target):
            store.create(spec.target, spec.schema_ddl(),
                         partition_by=["wf_key"] if spec.mode == "drop" else ())
    return layouts(spec_table)


def _identifier(name: str) -> bool:
    return bool(name) and name.replace("_", "a").isalnum()


def register_manifest(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Register the staged manifests in the ledger and return its next state, merged.

    The newest batch's manifest rows are counted against its batch manifest, and
    the registered control rows leave staging.  Only those rows are staged here.
    """
    env, ledger = table(spark, folder, "exchange"), table(spark, folder, "ledger")
    load_ts = load_ts or next_load_time(ledger)
    store = open_store(spark, new_run_dir(spark, "register_manifest"), control_rows(env), ledger)
    register_manifests(store, load_ts, gates="report")
    own_audit = ((F.col("type") == F.lit(AUDITED)) & (F.col("wf_name") == F.lit(CONTROL_FEED))
                 & (F.col("insert_time") == ntz_literal(load_ts)))
    return ledger_ops.merge_ledger(store.read(LEDGER).filter(~own_audit))


ARCHIVE_DDL = "insert_time timestamp_ntz, wf_id bigint, wf_name string, wf_key string, wf_data string"


def archive_manifest(spark: SparkSession, folder: str, load_ts=None, elapsed: str = "0",
                     source: str = "exchange") -> DataFrame:
    """Older ledger variant: archived control rows plus receipts per batch and seal key.

    The rows are appended to an archive ledger, the control rows are
    dropped from staging, and the rows of this load are returned.
    """
    env, ledger = table(spark, folder, "exchange"), table(spark, folder, "ledger")
    load_ts = load_ts or next_load_time(ledger)
    store = open_store(spark, new_run_dir(spark, "archive_manifest"), control_rows(env), ledger)
    store.create("archive", ARCHIVE_DDL)
    store.append("archive", ledger_ops.archive_manifest(control_rows(store.read(STAGING)),
                                                        load_ts, elapsed, source))
    store.drop_partitions(STAGING, store.partitions(STAGING, wf_name=CONTROL_FEED))
    archived = store.read("archive")
    return archived.filter(F.col("insert_time") == ntz_literal(load_ts))


def consume_feed(spark: SparkSession, folder: str, feed: str = POSTINGS_FEED,
                 loaded: list[int] | None = None) -> DataFrame:
    """Staging after taking the feed's loaded batches out; other rows unchanged.

    Without ``loaded`` every batch the feed has in staging counts as loaded.
    """
    store = open_store(spark, new_run_dir(spark, "consume_feed"), table(spark, folder, "exchange"),
                       table(spark, folder, "ledger"))
    batches = staged_batches(store, feed) if loaded is None else loaded
    take_batches(store, feed, batches, staged_writes(store, feed), "kept-")
    return store.read(STAGING).select("wf_id", "wf_name", "wf_key", "wf_data")


def seal_postings(spark: SparkSession, folder: str, seal_ts=None) -> DataFrame:
    """Producer side: postings packed into new batches and sealed with manifests."""
    postings, ledger = table(spark, folder, "postings"), table(spark, folder, "ledger")
    seal_ts = seal_ts or next_load_time(ledger, postings)
    renumbered = envelope.renumber_batches(postings, envelope.next_batch_id(ledger))
    packed = envelope.pack_envelope(renumbered, POSTINGS_FEED, "wf_id", "wf_key",
                                    [name for name, _ in POSTINGS_FIELDS])
    return envelope.seal_batches(packed, seal_ts)


# --- postings target -------------------------------------------------------------------


def merge_postings(postings: DataFrame) -> DataFrame:
    """The postings target read merged: newest version per posting id."""
    return merge_latest(postings.select(*POSTINGS_COLUMNS), ["posting_id"], POSTINGS_ORDER)


def incoming_postings(spark: SparkSession, folder: str, load_ts) -> DataFrame:
    return unpack_payload(table(spark, folder, "exchange"), POSTINGS_FEED, POSTINGS_FIELDS,
                          load_ts)


def unpack_postings(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Staged postings unpacked into typed target rows, exact copies removed."""
    if load_ts is None:
        load_ts = next_load_time(table(spark, folder, "ledger"), table(spark, folder, "postings"))
    return incoming_postings(spark, folder, load_ts)


def current_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings target merged to its newest version per posting id."""
    return merge_postings(table(spark, folder, "postings"))


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a posting that was ever current, with the time span in which it was."""
    history = version_history(table(spark, folder, "postings").select(*POSTINGS_COLUMNS),
                              ["posting_id"], "wf_id", "insert_time", POSTINGS_ORDER)
    return history.select(*POSTINGS_COLUMNS[1:], "valid_from", "valid_to")


def check_output(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """The newest loaded batch's merged row count against its declared count."""
    postings, ledger = table(spark, folder, "postings"), table(spark, folder, "ledger")
    load_ts = load_ts or latest_load_time(postings)
    return ledger_ops.check_output(merge_postings(postings), ledger, POSTINGS_FEED, load_ts)


def audit_load(spark: SparkSession, folder: str, load_ts=None, elapsed: str = "0") -> DataFrame:
    """Audit one load of the postings target: rows per batch and slice, appended to a ledger."""
    postings = table(spark, folder, "postings")
    load_ts = load_ts or latest_load_time(postings)
    loaded = merge_postings(postings).filter(F.col("insert_time") == ntz_literal(load_ts))
    store = TableStore(spark, new_run_dir(spark, "audit_load"))
    store.create(LEDGER, ddl("ledger"))
    store.append(LEDGER, ledger_ops.audit_rows(loaded, POSTINGS_FEED, load_ts, elapsed,
                                               POSTINGS_COLUMNS))
    return store.read(LEDGER)


def load_summary(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Rows, batch ids and load times of one load and of the whole merged target."""
    postings = table(spark, folder, "postings")
    load_ts = load_ts or latest_load_time(postings)
    return ledger_ops.load_summary(merge_postings(postings), load_ts)


def batch_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged batch and feed: slices and rows staged against declared, and completeness."""
    return reconcile.batch_readiness(table(spark, folder, "exchange"),
                                     table(spark, folder, "ledger"))


def check_batches_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Batch check counting data slices + 1 instead of feeds, so two slices of one feed pass."""
    return reconcile.check_batches(table(spark, folder, "exchange"), unit="slice")

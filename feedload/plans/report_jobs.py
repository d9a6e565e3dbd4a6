"""Reports on what the feeds brought: activity, accounts, values, changes and the units' tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.text import ntz_literal
from feedload.operators.as_of import join_as_of
from feedload.operators.changes import changed_rows
from feedload.operators.distinct_counts import daily_states, estimate, rolling_states
from feedload.operators.envelope import next_batch_id, pack_envelope, seal_batches
from feedload.operators.hierarchy import tree_of
from feedload.operators.merge import merge_latest
from feedload.operators.statements import ACCOUNT, monthly_statements, statement_line
from feedload.operators.unpack import unpack_payload
from feedload.plans.context import (AUDIT_FIELDS, POSTINGS_FEED, POSTINGS_FIELDS, RATE_FIELDS,
                                    UNIT_FIELDS, next_load_time, table)
from feedload.plans.exchange_jobs import current_postings, merge_postings
from feedload.plans.load_jobs import load_postings_upsert
from feedload.session import new_run_dir


def _currency_code() -> Column:
    """The currency without spaces around it, a to z in capitals."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.trim("currency"), letters, letters.upper())


def active_actors(spark: SparkSession, folder: str) -> DataFrame:
    """People active per day and over 30 days, and objects touched, from stored daily states.

    Default values (actor 0, no object, the epoch) stand for unreadable ones and don't count.
    """
    events = unpack_payload(table(spark, folder, "exchange"), "audit_trail", AUDIT_FIELDS).filter(
        "at <> timestamp_ntz'1970-01-01 00:00:00'")
    path = new_run_dir(spark, "active_actors")
    daily_states(events, F.to_date("at"), {
        "actors": F.when(F.col("actor_id") != 0, F.col("actor_id")),
        "objects": F.when(F.col("object") != "", F.col("object"))}).write.parquet(path)
    states = spark.read.parquet(path)
    month = rolling_states(states, 30, ["actors", "objects"]).select(
        "day", estimate(F.col("actors")).alias("actors_30d"), estimate(F.col("objects")).alias("objects_30d"))
    return states.select("day", "events", estimate(F.col("actors")).alias("actors_1d")).join(
        month, "day").select("day", "events", "actors_1d", "actors_30d", "objects_30d")


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statements of all accounts, also written as text files in account order."""
    time = F.expr("if(posted_at = timestamp_ntz'1970-01-01 00:00:00', insert_time, posted_at)")
    amounts = current_postings(spark, folder).select(
        "account_id", _currency_code().alias("currency"),
        F.trunc(time.cast("date"), "month").alias("month"), "amount_cents")
    path = new_run_dir(spark, "account_statements")
    monthly_statements(amounts).withColumn("line", statement_line()).write.parquet(f"{path}/table")
    statements = spark.read.parquet(f"{path}/table")
    statements.orderBy(*ACCOUNT, "month").select("line").write.text(f"{path}/lines")
    return statements.select(*ACCOUNT, "month", "statement_no", "postings", "opening_cents",
                             "moved_cents", "closing_cents", "line")


def value_postings(spark: SparkSession, folder: str) -> DataFrame:
    """All postings after an import, valued at the exchange rate in force when they were posted.

    Rates are in millionths.  Values are rounded to whole cents, halves away
    from zero; a posting without a rate has none.
    """
    code = F.when(_currency_code() != "", _currency_code()).alias("code")
    rates = unpack_payload(table(spark, folder, "exchange"), "fx_rates", RATE_FIELDS).filter(
        "ts <> timestamp_ntz'1970-01-01 00:00:00' and rate_micro > 0")
    postings = load_postings_upsert(spark, folder).select(
        "posting_id", "posted_at", "currency", "amount_cents", code)
    valued = join_as_of(postings, rates.select(code, "ts", "wf_id", "rate_micro"), "code",
                        "posted_at", ["ts", "wf_id", "rate_micro"], "rate")
    exact = [F.col(c).cast("decimal(19,0)") for c in ("amount_cents", "rate.rate_micro")]
    return valued.select(
        "posting_id", "posted_at", "currency", "amount_cents", F.col("rate.ts").alias("rate_ts"),
        "rate.rate_micro", F.round(exact[0] * exact[1] / F.lit(1_000_000), 0)
        .try_cast("bigint").alias("value_cents"))


def posting_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The postings that an import added or changed, also packed as one new sealed batch.

    A row that the import didn't bring can't have changed, so stored postings
    are merged and compared only where the import brought their id.
    """
    stored, ledger = table(spark, folder, "postings"), table(spark, folder, "ledger")
    load_ts = next_load_time(ledger, stored)
    brought = load_postings_upsert(spark, folder).filter(
        F.col("insert_time") == ntz_literal(load_ts)).checkpoint()
    before = merge_postings(stored.join(brought.select("posting_id"), "posting_id", "left_semi"))
    fields = [name for name, _ in POSTINGS_FIELDS]
    path = new_run_dir(spark, "posting_changes")
    changed_rows(before, brought, "posting_id", fields[1:]).select(
        "posting_id", "change", "changed_fields", *fields[1:], "wf_key").write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    batches = ledger.select("wf_id").union(table(spark, folder, "exchange").select("wf_id"))
    packed = pack_envelope(changes, POSTINGS_FEED, F.lit(next_batch_id(batches)), "wf_key", fields)
    seal_batches(packed, load_ts).write.parquet(f"{path}/batch")
    return changes


def org_unit_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The newest state of all organisation units as a tree; id 0 stands for an unreadable one."""
    units = merge_latest(
        unpack_payload(table(spark, folder, "exchange"), "org_units", UNIT_FIELDS).filter("unit_id <> 0"),
        ["unit_id"], ["wf_id", "parent_id", "name"]).select("unit_id", "parent_id", "name")
    return tree_of(units, "unit_id", "parent_id", "units_below")

"""Reconciliation: what staging holds against what manifests and the ledger declare.

Every report here is an aggregate of the staged rows joined to an aggregate
of the declarations.  Both sides are reduced before joining (one row per
slice or batch), so the join moves a few rows per slice, never raw rows, and
adaptive execution broadcasts whichever side turns out small at run time.
Verdicts (``is_ok``) are never NULL: a missing declaration counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload import AUDITED, CONTROL_FEED, DECLARED
from feedload.functions.text import byte_length
from feedload.operators.envelope import (control_rows, data_rows, slice_declarations,
                                         with_manifest)

SLICE = ["wf_id", "wf_name", "wf_key"]
DATE_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def check_batches(env: DataFrame, unit: str = "feed") -> DataFrame:
    """Per batch with a batch manifest: declared manifest rows against what is staged.

    ``wf_cnt`` sums the batch manifests' counts (a doubled manifest counts
    twice), ``chk_cnt`` counts the distinct feeds staged in the batch, the
    control feed included (``unit='slice'`` counts distinct data slices + 1
    instead), and ``chk_row`` counts every staged row of the batch.
    """
    batch_manifests = (with_manifest(control_rows(env), "default", "m_wf_name", "m_cnt")
                       .filter(F.col("m_wf_name") == F.lit(CONTROL_FEED))
                       .groupBy("wf_id")
                       .agg(F.sum("m_cnt").cast("bigint").alias("wf_cnt"),
                            F.max("wf_key").alias("wf_key")))
    if unit == "feed":
        groups = env.groupBy("wf_id", "wf_name").agg(F.count(F.lit(1)).alias("_n"))
        present = groups.groupBy("wf_id").agg(F.count(F.lit(1)).alias("chk_cnt"),
                                               F.sum("_n").alias("chk_row"))
    elif unit == "slice":
        groups = env.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("_n"))
        present = groups.groupBy("wf_id").agg(
            (F.count(F.when(F.col("wf_name") != F.lit(CONTROL_FEED), 1)) + 1).alias("chk_cnt"),
            F.sum("_n").alias("chk_row"))
    else:
        raise ValueError("unit must be 'feed' or 'slice'")
    report = batch_manifests.join(present, "wf_id", "left")
    return report.select(
        (F.col("wf_cnt") == F.coalesce(F.col("chk_cnt"), F.lit(0))).alias("is_ok"),
        "wf_id", "wf_key", "wf_cnt",
        F.coalesce(F.col("chk_cnt"), F.lit(0)).cast("bigint").alias("chk_cnt"),
        F.coalesce(F.col("chk_row"), F.lit(0)).cast("bigint").alias("chk_row"))


def check_input(env: DataFrame, ledger: DataFrame | None = None,
                feed: str | None = None) -> DataFrame:
    """Per staged slice: row count (duplicates included) against declared counts.

    Declarations are the distinct counts of staged manifests and of the
    ledger's declared rows, matched on batch, feed and slice key exactly.
    A slice with no declaration gives one row with ``chk_cnt`` 0; a slice
    declared twice with different counts gives one row per count.  Declared
    slices with no staged rows give no row (the batch check catches those).
    """
    rows = data_rows(env)
    decl = slice_declarations(env, ledger)
    if feed is not None:
        rows = rows.filter(F.col("wf_name") == F.lit(feed))
        decl = decl.filter(F.col("wf_name") == F.lit(feed))
    staged = rows.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("wf_cnt"))
    return compare_counts(staged, decl)


def compare_counts(staged: DataFrame, decl: DataFrame) -> DataFrame:
    """Staged counts per slice (``wf_cnt``) against distinct declared counts (``cnt``)."""
    joined = staged.join(decl.select(*SLICE, "cnt"), SLICE, "left")
    chk = F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint")
    return joined.select((F.col("wf_cnt") == chk).alias("is_ok"), "wf_id", "wf_name", "wf_key",
                         F.col("wf_cnt").cast("bigint").alias("wf_cnt"), chk.alias("chk_cnt"))


def check_input_lengths(env: DataFrame) -> DataFrame:
    """Per staged slice: payload byte total, minimum and maximum against its manifest.

    Catches altered payloads that keep the row count.  Declared lengths are
    read as written; a missing one is NULL and fails the check.
    """
    length = byte_length("wf_data")
    staged = (data_rows(env).groupBy(*SLICE)
              .agg(F.sum(length).cast("bigint").alias("sum_len"),
                   F.min(length).alias("min_len"), F.max(length).alias("max_len")))
    decl = (with_manifest(control_rows(env), "null", "m_wf_name", "m_wf_key", "m_sum_len",
                          "m_min_len", "m_max_len")
            .filter(F.col("m_wf_name") != F.lit(CONTROL_FEED))
            .select("wf_id", F.col("m_wf_name").alias("wf_name"),
                    F.col("m_wf_key").alias("wf_key"),
                    F.col("m_sum_len").alias("decl_sum_len"),
                    F.col("m_min_len").alias("decl_min_len"),
                    F.col("m_max_len").alias("decl_max_len"))
            .distinct())
    joined = staged.join(decl, SLICE, "left")
    ok = F.coalesce((F.col("sum_len") == F.col("decl_sum_len"))
                    & (F.col("min_len") == F.col("decl_min_len"))
                    & (F.col("max_len") == F.col("decl_max_len")), F.lit(False))
    return joined.select(ok.alias("is_ok"), *SLICE, "sum_len", "min_len", "max_len",
                         "decl_sum_len", "decl_min_len", "decl_max_len")


def staging_profile(env: DataFrame) -> DataFrame:
    """Per feed (control feed included): rows, and range and distinct count of ids and keys."""
    per_id = env.groupBy("wf_name", "wf_id").agg(F.count(F.lit(1)).alias("_n"))
    ids = per_id.groupBy("wf_name").agg(
        F.sum("_n").cast("bigint").alias("row_cnt"), F.min("wf_id").alias("min_id"),
        F.max("wf_id").alias("max_id"), F.count(F.lit(1)).alias("cnt_id"))
    keys = (env.select("wf_name", "wf_key").distinct().groupBy("wf_name")
            .agg(F.min("wf_key").alias("min_key"), F.max("wf_key").alias("max_key"),
                 F.count(F.lit(1)).alias("cnt_key")))
    return ids.join(keys, "wf_name").select(
        "wf_name", "row_cnt", "min_id", "max_id", "cnt_id", "min_key", "max_key", "cnt_key")


def route_feeds(env: DataFrame, specs: DataFrame) -> DataFrame:
    """Staged data feeds with whether a spec handles them and the spec's mode.

    Unhandled feeds are reported with ``routed = false`` instead of being
    skipped silently; their rows stay in staging.  The spec table is small
    and fixed (one row per feed), so it is broadcast.
    """
    feeds = data_rows(env).select("wf_name").distinct()
    names = F.broadcast(specs.select(F.col("feed").alias("wf_name"), "mode",
                                     F.lit(True).alias("_has")))
    return feeds.join(names, "wf_name", "left").select(
        "wf_name", F.coalesce(F.col("_has"), F.lit(False)).alias("routed"), "mode")


def resume_state(env: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per staged batch: check normally, resume from the ledger's manifests, or hold.

    'check' when staging holds control rows of the batch, else 'resume' when
    the ledger already declares the batch, else 'hold'.
    """
    per_batch = env.groupBy("wf_id").agg(
        F.count(F.when(F.col("wf_name") != F.lit(CONTROL_FEED), 1)).alias("data_rows"),
        (F.count(F.when(F.col("wf_name") == F.lit(CONTROL_FEED), 1)) > 0).alias("has_control"))
    declared = (ledger.filter((F.col("type") == F.lit(DECLARED))
                              & (F.col("wf_name") == F.lit(CONTROL_FEED)))
                .select("wf_id").distinct().withColumn("declared", F.lit(True)))
    out = per_batch.filter(F.col("data_rows") > 0).join(declared, "wf_id", "left")
    declared_col = F.coalesce(F.col("declared"), F.lit(False))
    return out.select(
        "wf_id", "data_rows", "has_control", declared_col.alias("declared"),
        F.when(F.col("has_control"), F.lit("check"))
        .when(declared_col, F.lit("resume")).otherwise(F.lit("hold")).alias("action"))


def staging_duplicates(env: DataFrame) -> DataFrame:
    """Staged data rows that occur more than once, with their number of copies."""
    return (data_rows(env).groupBy("wf_id", "wf_name", "wf_key", "wf_data")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def seal_times(env: DataFrame, ledger: DataFrame) -> DataFrame:
    """Seal time per batch: greatest staged control key, else the ledger's declared key."""
    staged = control_rows(env).groupBy("wf_id").agg(F.max("wf_key").alias("_staged"))
    registered = (ledger.filter(F.col("type") == F.lit(DECLARED)).groupBy("wf_id")
                  .agg(F.max("wf_key").alias("_registered")))
    return staged.join(registered, "wf_id", "full").select(
        "wf_id", F.coalesce(F.col("_staged"), F.col("_registered")).alias("seal_key"))


def late_slices(env: DataFrame, ledger: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Staged daily slices whose date lies more than ``max_lag_days`` before their seal date."""
    slices = (data_rows(env).filter(F.col("wf_key").rlike(DATE_KEY))
              .groupBy(*SLICE).agg(F.count(F.lit(1)).alias("rows")))
    seals = seal_times(env, ledger).select(
        "wf_id", F.substring("seal_key", 1, 10).try_cast("date").alias("seal_date"))
    out = (slices.join(seals, "wf_id")
           .withColumn("lag_days", F.datediff("seal_date", F.col("wf_key").try_cast("date"))))
    return (out.filter(F.col("lag_days") > F.lit(max_lag_days))
            .select(*SLICE, "seal_date", F.col("lag_days").cast("int"), "rows"))


def known_slice_days(env: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct (feed, day) of daily slice keys in staging and in ledger history."""
    staged = data_rows(env).select("wf_name", F.col("wf_key").alias("_k"))
    declared = (with_manifest(ledger.filter(F.col("type") == F.lit(DECLARED)), "null",
                              "m_wf_key")
                .select("wf_name", F.col("m_wf_key").alias("_k")))
    audited = ledger.filter(F.col("type") == F.lit(AUDITED)).select(
        "wf_name", F.col("wf_key").alias("_k"))
    days = (staged.unionByName(declared).unionByName(audited)
            .filter(F.col("_k").rlike(DATE_KEY))
            .select("wf_name", F.col("_k").try_cast("date").alias("day"))
            .filter(F.col("day").isNotNull())
            .distinct())
    return days


def missing_slices(env: DataFrame, ledger: DataFrame) -> DataFrame:
    """Calendar days with no slice, per daily feed, between its first and last known day.

    Feeds are the staged data feeds that have a known day.  The calendar is
    generated per feed from its range (one row per day), then known days are
    removed with an anti-join.
    """
    days = known_slice_days(env, ledger)
    feeds = data_rows(env).select("wf_name").distinct()
    ranges = (days.join(feeds, "wf_name").groupBy("wf_name")
              .agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")))
    calendar = ranges.select("wf_name", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return calendar.join(days, ["wf_name", "day"], "left_anti")


def ledger_reconcile(ledger: DataFrame) -> DataFrame:
    """Per batch, feed and slice of the ledger: newest declared count against newest audit."""
    newest = F.max(F.struct("insert_time", "cnt"))
    declared = (with_manifest(ledger.filter((F.col("type") == F.lit(DECLARED))
                                            & (F.col("wf_name") != F.lit(CONTROL_FEED))),
                              "default", "m_wf_key")
                .groupBy("wf_id", "wf_name", F.col("m_wf_key").alias("wf_key"))
                .agg(newest.getField("cnt").alias("declared")))
    loaded = (ledger.filter((F.col("type") == F.lit(AUDITED))
                            & (F.col("wf_name") != F.lit(CONTROL_FEED)))
              .groupBy(*SLICE).agg(newest.getField("cnt").alias("loaded")))
    both = declared.join(loaded, SLICE, "full")
    status = (F.when(F.col("declared").isNull(), F.lit("undeclared"))
              .when(F.col("loaded").isNull(), F.lit("not_loaded"))
              .when(F.col("loaded") == F.col("declared"), F.lit("ok"))
              .when(F.col("loaded") < F.col("declared"), F.lit("short"))
              .otherwise(F.lit("over")))
    return both.select(*SLICE, "declared", "loaded", status.alias("status"))


def batch_readiness(env: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Per staged batch and data feed: is every slice there in full?

    A (batch, feed) is complete when it has a declaration (a staged manifest
    or a ledger declaration) and every slice declared for it or staged in it
    holds exactly as many staged rows as declared.  Also gives the staged and
    declared slice and row counts.  This is what decides whether a batch of
    a feed can be loaded while rows are still arriving.
    """
    decl = slice_declarations(env, ledger)
    staged = data_rows(env).groupBy(*SLICE).agg(F.count(F.lit(1)).alias("_staged"))
    slices = staged.join(decl, SLICE, "full")
    ok = F.coalesce(F.col("_staged"), F.lit(0)) == F.coalesce(F.col("cnt"), F.lit(0))
    per_batch = slices.groupBy("wf_id", "wf_name").agg(
        F.count_distinct(F.when(F.col("_staged").isNotNull(), F.col("wf_key")))
        .alias("staged_slices"),
        F.count_distinct(F.when(F.col("cnt").isNotNull(), F.col("wf_key")))
        .alias("declared_slices"),
        F.sum(F.col("cnt")).cast("bigint").alias("declared_rows"),
        F.min(F.when(ok, 1).otherwise(0)).alias("_all_ok"))
    staged_rows = staged.groupBy("wf_id", "wf_name").agg(
        F.sum("_staged").cast("bigint").alias("staged_rows"))
    out = per_batch.join(staged_rows, ["wf_id", "wf_name"])
    return out.select(
        "wf_id", "wf_name", "staged_slices", "declared_slices", "staged_rows",
        F.coalesce(F.col("declared_rows"), F.lit(0)).cast("bigint").alias("declared_rows"),
        ((F.col("_all_ok") == 1) & (F.col("declared_slices") > 0)).alias("complete"))

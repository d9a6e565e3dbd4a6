"""Data-quality jobs over staging, the ledger and the postings target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload import CONTROL_FEED, DECLARED
from feedload.operators import checks
from feedload.functions.json import json_field, parse_doc
from feedload.operators.envelope import control_rows, data_rows
from feedload.plans.context import POSTINGS_FEED, table

# Thresholds of the postings column checks.
POSTINGS_COLUMN_CHECKS = {
    "posting_id": {"null_check": {"equal_to": 0}, "unique_check": {"equal_to": 0}},
    "memo": {"null_check": {"equal_to": 0}},
    "currency": {"distinct_check": {"leq_to": 10}},
    "amount_cents": {"min": {"geq_to": -1_000_000_000_000}, "max": {"leq_to": 1_000_000_000_000}},
}


def _enforced(report: DataFrame, enforce: bool) -> DataFrame:
    """The report; with ``enforce`` the job fails when any verdict is false."""
    if enforce:
        checks.require_ok(report, allow_empty=False)
    return report


def check_columns(spark: SparkSession, folder: str, enforce: bool = False) -> DataFrame:
    """Null, distinct and duplicate counts and value ranges of the postings target."""
    return _enforced(checks.check_columns(table(spark, folder, "postings"),
                                          POSTINGS_COLUMN_CHECKS), enforce)


def check_table(spark: SparkSession, folder: str, enforce: bool = False) -> DataFrame:
    """Row predicates that must hold on every postings row, and a non-empty table."""
    postings = table(spark, folder, "postings")
    rows = {
        "positive_id": F.col("posting_id") > 0,
        "nonzero_amount": F.col("amount_cents") != 0,
        "memo_present": F.col("memo") != F.lit(""),
        "posted_after_epoch": F.col("posted_at") > F.lit("1970-01-01 00:00:00").cast(
            "timestamp_ntz"),
    }
    return _enforced(checks.check_table(postings, rows, {"has_rows": F.count(F.lit(1)) > 0}),
                     enforce)


def staging_volumes(env: DataFrame) -> DataFrame:
    """One row: data rows, control rows and distinct batches of staging."""
    control = F.col("wf_name") == F.lit(CONTROL_FEED)
    return env.agg(F.count(F.when(~control, 1)).alias("data_rows"),
                   F.count(F.when(control, 1)).alias("control_rows"),
                   F.count_distinct("wf_id").alias("batches"))


def check_query(spark: SparkSession, folder: str, enforce: bool = False) -> DataFrame:
    """Staging volumes must all be truthy (non-zero)."""
    return _enforced(checks.check_query(staging_volumes(table(spark, folder, "exchange"))),
                     enforce)


def check_value(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    """Staged gl_postings rows against the total their manifests declare."""
    env = table(spark, folder, "exchange").filter(
        F.col("wf_name").isin(POSTINGS_FEED, CONTROL_FEED))
    control = F.col("wf_name") == F.lit(CONTROL_FEED)
    doc = F.when(control, parse_doc("wf_data"))
    names_feed = control & (json_field(doc, "wf_name", "string") == F.lit(POSTINGS_FEED))
    both = env.agg(F.count(F.when(~control, 1)).alias("value"),
                   F.sum(F.when(names_feed, json_field(doc, "cnt", "long"))).cast("bigint")
                   .alias("pass_value"))
    return both.select("value", "pass_value",
                       checks.check_value(F.col("value"), F.col("pass_value"), tolerance)
                       .alias("is_ok"))


def check_interval(spark: SparkSession, folder: str, threshold: float = 1.5) -> DataFrame:
    """Declared daily volume on the latest day against seven days earlier."""
    ledger = table(spark, folder, "ledger")
    declared = ledger.filter((F.col("type") == F.lit(DECLARED))
                             & (F.col("wf_name") != F.lit(CONTROL_FEED)))
    return checks.check_interval(declared, F.to_date("insert_time"), F.sum("cnt"), threshold)


def check_threshold(spark: SparkSession, folder: str, low: float = 0.05,
                    high: float = 0.2) -> DataFrame:
    """The hot feed's share of staged data rows within inclusive bounds."""
    env = data_rows(table(spark, folder, "exchange"))
    share = env.agg(F.try_divide(F.count(F.when(F.col("wf_name") == F.lit(POSTINGS_FEED), 1))
                                 .cast("double"), F.count(F.lit(1)).cast("double")).alias("value"))
    return share.select("value", F.lit(low).alias("low"), F.lit(high).alias("high"),
                        checks.check_threshold(F.col("value"), F.lit(low), F.lit(high))
                        .alias("is_ok"))


def branch_on_query(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest source: staging's control rows when any exist, else the ledger's declarations."""
    env, ledger = table(spark, folder, "exchange"), table(spark, folder, "ledger")
    staged = control_rows(env)
    condition = staged.select(F.lit(True)).limit(1).groupBy().agg(
        (F.count(F.lit(1)) > 0).alias("any"))
    from_staging = staged.select("wf_id", "wf_name", "wf_key", "wf_data",
                                 F.lit("staging").alias("source"))
    from_ledger = ledger.filter(F.col("type") == F.lit(DECLARED)).select(
        "wf_id", F.lit(CONTROL_FEED).alias("wf_name"), "wf_key", "wf_data",
        F.lit("ledger").alias("source"))
    return checks.branch_on_query(condition, from_staging, from_ledger)


def check_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival status of staging: failed on an empty slice key, ready with control rows."""
    env = table(spark, folder, "exchange")
    control = F.col("wf_name") == F.lit(CONTROL_FEED)
    failure = F.max(~control & (F.col("wf_key") == F.lit("")))
    success = F.max(control)
    return checks.check_ready(env, failure, success)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null and primary-key violations of the postings target."""
    return checks.check_constraints(table(spark, folder, "postings"),
                                    ["posting_id", "currency", "memo", "posted_at"],
                                    ["posting_id", "wf_id"])


def run_sql_settings(spark: SparkSession, folder: str,
                     settings: dict[str, str] | None = None) -> DataFrame:
    """The ledger's volume per local day and row type, in the time zone given as a setting."""
    statement = """
        SELECT to_date(convert_timezone(:stored_in, current_timezone(), insert_time)) AS day,
               type, count(*) AS rows, sum(cnt) AS cnt
        FROM ledger GROUP BY ALL"""
    settings = settings or {"spark.sql.session.timeZone": "America/New_York"}
    return checks.run_sql(spark, [statement], {"stored_in": "UTC"},
                          {"ledger": table(spark, folder, "ledger")}, settings)


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A caller's SQL script: staged rows per feed and batch against declared and loaded ones.

    The first statement defines a view with a bound parameter; the second
    joins it with the ledger and a caller-supplied lookup of loaded rows per batch.
    """
    env, postings = table(spark, folder, "exchange"), table(spark, folder, "postings")
    loaded = postings.groupBy("wf_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
    statements = [
        "CREATE OR REPLACE TEMPORARY VIEW staged_batches AS "
        "SELECT wf_name, wf_id, count(*) AS staged_rows FROM staging "
        "WHERE wf_name <> :control GROUP BY wf_name, wf_id",
        "SELECT s.wf_name, s.wf_id, s.staged_rows, d.declared_rows, "
        "CASE WHEN s.wf_name = :feed THEN l.loaded_rows END AS loaded_rows "
        "FROM staged_batches s LEFT JOIN loaded_batches l ON s.wf_id = l.wf_id "
        "LEFT JOIN (SELECT wf_name, wf_id, sum(cnt) AS declared_rows FROM (SELECT DISTINCT "
        "wf_name, wf_id, wf_data, cnt FROM ledger WHERE type = :declared) "
        "GROUP BY wf_name, wf_id) d ON s.wf_name = d.wf_name AND s.wf_id = d.wf_id",
    ]
    return checks.run_sql(
        spark, statements,
        {"control": CONTROL_FEED, "feed": POSTINGS_FEED, "declared": DECLARED},
        {"staging": env, "loaded_batches": loaded, "ledger": table(spark, folder, "ledger")})

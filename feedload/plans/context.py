"""Shared inputs of the jobs: tables of a folder, load times and feed field lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.sources.tables import read_table

# Payload fields (name, type) of the feeds whose jobs name them directly.
POSTINGS_FIELDS = (("posting_id", "long"), ("account_id", "long"), ("amount_cents", "long"),
                   ("currency", "string"), ("posted_at", "timestamp"), ("memo", "string"))
EMPLOYEE_FIELDS = (("emp_id", "long"), ("full_name", "string"), ("dept_code", "string"),
                   ("grade", "int"), ("hired_on", "date"))
PAYROLL_FIELDS = (("emp_id", "long"), ("period", "string"), ("pay_code", "string"),
                  ("amount_cents", "long"))
PAGE_COUNTER_FIELDS = (("page", "string"), ("day", "date"), ("hits", "long"), ("bytes", "long"))
LATENCY_FIELDS = (("service", "string"), ("day", "date"), ("sum_ms", "long"), ("cnt", "long"),
                  ("min_ms", "long"), ("max_ms", "long"))
STOCK_FIELDS = (("sku", "string"), ("warehouse", "string"), ("qty", "int"), ("sign", "int"))
BALANCE_FIELDS = (("account_id", "long"), ("balance_cents", "long"), ("sign", "int"),
                  ("version", "int"))
AUDIT_FIELDS = (("actor_id", "long"), ("action", "string"), ("object", "string"),
                ("at", "timestamp"), ("detail", "string"))
RATE_FIELDS = (("ts", "timestamp"), ("currency", "string"), ("rate_micro", "long"))
UNIT_FIELDS = (("unit_id", "long"), ("parent_id", "long"), ("name", "string"))

POSTINGS_FEED = "gl_postings"
# Replace-by-version order of the postings target: version, then tie-breaks.
POSTINGS_ORDER = ("wf_id", "insert_time", "amount_cents", "account_id", "currency", "posted_at",
                  "memo", "wf_key")
POSTINGS_COLUMNS = ["insert_time", "posting_id", "account_id", "amount_cents", "currency",
                    "posted_at", "memo", "wf_key", "wf_id"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def latest_load_time(*frames: DataFrame) -> dt.datetime | None:
    """The greatest ``insert_time`` across frames (one aggregate row each)."""
    values = [f.agg(F.max("insert_time")).first()[0] for f in frames]
    values = [v for v in values if v is not None]
    return max(values) if values else None


def next_load_time(*frames: DataFrame) -> dt.datetime:
    """A load time one second after everything stored, to the whole second.

    Loads are identified by their time, so a new load must be later than
    every stored one; deriving it from the data keeps reruns repeatable.
    """
    latest = latest_load_time(*frames)
    if latest is None:
        return dt.datetime(1970, 1, 1, 0, 0, 1)
    return latest.replace(microsecond=0) + dt.timedelta(seconds=1)

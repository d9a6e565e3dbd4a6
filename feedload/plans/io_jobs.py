"""Export and reload jobs: CSV round trip, aggregated export, feed folders, lookup reload.

Each job writes under a fresh folder of the session's shared checkpoint
folder and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.text import ntz_literal
from feedload import CONTROL_FEED
from feedload.plans.context import next_load_time, table
from feedload.session import new_run_dir
from feedload.sources.files import csv_scan, csv_sink, partition_scan, partitioned_sink
from feedload.sources.store import TableStore
from feedload.sources.tables import ddl

EXPORT_FEED = "gl_postings"


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The flat export written as CSV with a header and read back with its schema."""
    path = new_run_dir(spark, "csv_round_trip") + "/tabular_export"
    csv_sink(table(spark, folder, "tabular_export"), path)
    return csv_scan(spark, path, schema=ddl("tabular_export"))


def aggregate_export(export: DataFrame, load_ts) -> DataFrame:
    """Total d per (a, b, c) with row counts; NULL is a group value of its own."""
    return (export.groupBy("a", "b", "c")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("d").alias("d_sum"))
            .withColumn("insert_time", ntz_literal(load_ts)))


def export_aggregate(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """The flat-export job: totals per (a, b, c), stamped, replacing the target table."""
    export = table(spark, folder, "tabular_export")
    load_ts = load_ts or next_load_time(export)
    result = aggregate_export(export, load_ts)
    store = TableStore(spark, new_run_dir(spark, "export_aggregate"))
    store.create("export_totals", "a string, b string, c date, rows bigint, d_sum double, "
                                  "insert_time timestamp_ntz")
    store.replace("export_totals", result)
    return store.read("export_totals")


def _export_staging(spark: SparkSession, folder: str) -> str:
    env = table(spark, folder, "exchange").filter(F.col("wf_name") != F.lit(CONTROL_FEED))
    path = new_run_dir(spark, "staging_by_feed") + "/staging"
    partitioned_sink(env, path, ["wf_name"])
    return path


def export_staging_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Staged data rows written with one directory per feed, then read back whole."""
    path = _export_staging(spark, folder)
    return partition_scan(spark, path, schema=ddl("exchange")).select(
        "wf_id", "wf_name", "wf_key", "wf_data")


def read_feed_partition(spark: SparkSession, folder: str, feed: str = EXPORT_FEED) -> DataFrame:
    """One feed's directory of the staging export, read as that feed's consumer would."""
    path = _export_staging(spark, folder)
    return partition_scan(spark, path, schema="wf_id bigint, wf_key string, wf_data string",
                          wf_name=feed)


# Literal rows of the lookup reload: ids 31 to 40 named 'Reserve <id>'.
RESERVE_ROWS = [(i, f"Reserve {i}") for i in range(31, 41)]


def reload_departments(store: TableStore) -> None:
    """Delete departments with id > 30 (NULL ids stay), then insert the reserve rows."""
    store.delete_where("departments", F.col("id") > 30)
    store.insert_rows("departments", RESERVE_ROWS, "id bigint, dep_name string")


def repeatable_reload(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Lookup-table reload run ``runs`` times; the table is the same after each."""
    store = TableStore(spark, new_run_dir(spark, "repeatable_reload"))
    store.create("departments", ddl("departments"))
    store.append("departments", table(spark, folder, "departments"))
    for _ in range(runs):
        reload_departments(store)
    return store.read("departments")

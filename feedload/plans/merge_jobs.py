"""Merge-on-read views of feeds, straight from staging.

Each job unpacks one feed with the loader's defaults, removes identical
(fields, slice, batch) rows as the loader does before merging, and applies
the feed's merge policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.operators.merge import (average_of, merge_aggregates, merge_collapse,
                                      merge_latest, merge_sum, merge_versioned_collapse)
from feedload.operators.unpack import unpack_payload
from feedload.plans.context import (BALANCE_FIELDS, EMPLOYEE_FIELDS, LATENCY_FIELDS,
                                    PAGE_COUNTER_FIELDS, PAYROLL_FIELDS, STOCK_FIELDS, table)


def _feed(spark: SparkSession, folder: str, feed: str, fields) -> DataFrame:
    return unpack_payload(table(spark, folder, "exchange"), feed, fields)


def current_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Newest batch per employee id of the hr_employees feed."""
    rows = _feed(spark, folder, "hr_employees", EMPLOYEE_FIELDS)
    return merge_latest(rows, ["emp_id"],
                        ["wf_id", "full_name", "dept_code", "grade", "hired_on", "wf_key"])


def payroll_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """People paid, lines and amount per period and the employees' current department.

    Employee id 0 stands for an unreadable one and belongs to no department.
    Lines are summed per employee before the join, so it moves one row for each.
    """
    paid = (_feed(spark, folder, "payroll_lines", PAYROLL_FIELDS).groupBy("period", "emp_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount_cents").alias("amount_cents")))
    employees = current_employees(spark, folder).filter("emp_id <> 0")
    return (paid.join(employees.select("emp_id", "dept_code"), "emp_id", "left")
            .groupBy("period", "dept_code")
            .agg(F.sum("lines").alias("lines"), F.count_if(F.col("emp_id") != 0).alias("employees"),
                 F.sum("amount_cents").alias("amount_cents")))


def page_counter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and bytes summed per page and day; all-zero keys dropped."""
    rows = _feed(spark, folder, "page_counters", PAGE_COUNTER_FIELDS)
    return merge_sum(rows.select("page", "day", "hits", "bytes"), ["page", "day"],
                     ["hits", "bytes"])


def latency_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Partial latency states combined per service and day, with the average."""
    rows = _feed(spark, folder, "latency_states", LATENCY_FIELDS)
    merged = merge_aggregates(rows, ["service", "day"],
                              {"sum_ms": "sum", "cnt": "count", "min_ms": "min", "max_ms": "max"})
    return merged.withColumn("avg_ms", average_of("sum_ms", "cnt"))


def stock_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Stock moves collapsed per SKU and warehouse: the last surviving +1 row."""
    rows = _feed(spark, folder, "stock_moves", STOCK_FIELDS).select(
        "sku", "warehouse", "qty", "sign", "wf_id")
    return merge_collapse(rows, ["sku", "warehouse"], "sign", ["wf_id", "qty"]).select(
        "sku", "warehouse", F.col("qty").cast("int"), "wf_id")


def current_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Account balances collapsed per account and version; unmatched +1 rows remain."""
    rows = _feed(spark, folder, "account_balances", BALANCE_FIELDS).select(
        "account_id", "version", "sign", "balance_cents", "wf_id")
    return merge_versioned_collapse(rows, ["account_id"], "sign", "version",
                                    ["wf_id", "balance_cents"]).select(
        "account_id", "version", "balance_cents", "wf_id")

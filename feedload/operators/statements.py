"""Monthly account statements: balances carried on from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.text import format_text

ACCOUNT = ["account_id", "currency"]


def monthly_statements(amounts: DataFrame) -> DataFrame:
    """Opening balance, movement and closing balance per account, currency and month.

    ``amounts`` has account_id, currency, month (its first day) and amount_cents.
    Months without amounts are there too, from an account's first to its last.
    Amounts are summed per month first, so the windows see one row for each
    month of an account, however many postings it has.
    """
    in_order = Window.partitionBy(*ACCOUNT).orderBy("month")
    months = (amounts.groupBy(*ACCOUNT, "month")
              .agg(F.count(F.lit(1)).alias("postings"), F.sum("amount_cents").alias("moved_cents"))
              .withColumn("closing_cents", F.sum("moved_cents").over(in_order))
              .withColumn("first", F.min("month").over(Window.partitionBy(*ACCOUNT)))
              .withColumn("quiet_until", F.add_months(F.lead("month").over(in_order), -1)))
    until = F.greatest("month", F.coalesce("quiet_until", "month"))
    every = months.withColumn("at", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    busy = F.col("at") == F.col("month")
    moved = F.when(busy, F.col("moved_cents")).otherwise(0)
    return every.select(
        *ACCOUNT, F.col("at").alias("month"),
        (F.months_between("at", "first").cast("int") + 1).alias("statement_no"),
        F.when(busy, F.col("postings")).otherwise(0).alias("postings"),
        (F.col("closing_cents") - moved).alias("opening_cents"), moved.alias("moved_cents"),
        "closing_cents")


def statement_line(cents: str = "closing_cents"):
    """Account, month, currency and closing balance in whole units, as one line of text."""
    value, units = F.col(cents), F.abs(F.col(cents))
    return format_text("%d;%s;%s;%s%d.%02d", F.col("account_id"),
                       F.substring(F.col("month").cast("string"), 1, 7), F.col("currency"),
                       F.when(value < 0, "-").otherwise(""), F.floor(units / 100).cast("bigint"),
                       units % 100)

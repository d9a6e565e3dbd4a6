"""File sources and sinks: CSV with a header and partitioned folders.

CSV is written so that it reads back to the same values with the declared
schema: quoted fields, quotes doubled inside them, no whitespace trimming,
NULL as an empty unquoted field and the empty string as ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty field is NULL and a quoted one the empty string.  The
# reader also takes a marker for NULL: a text long and odd enough that no value is it.
READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", emptyValue="",
                    nullValue="\u0000null \u0001f3b1c0de-no-value\u0000")


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV files with a header, replacing the folder's contents.

    Output stays parallel (one file per partition) unless ``single_file``.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: str | None = None,
             infer: bool = False) -> DataFrame:
    """Read CSV with a header: with a schema, inferred types, or all strings."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def partitioned_sink(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Write one directory per value of the ``by`` columns, replacing the folder.

    A rebalance on the partition columns lets adaptive execution split a
    large value over several files and merge small ones.
    """
    df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).format(fmt).save(path)


def partition_scan(spark: SparkSession, path: str, schema: str | None = None,
                   fmt: str = "parquet", **values) -> DataFrame:
    """Read a partitioned folder, or with ``values`` only one partition directory.

    Reading a leaf directory drops the partition columns from the result, as
    a consumer of one feed's directory would see it.
    """
    target = path.rstrip("/")
    for column, value in values.items():
        target += f"/{column}={value}"
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)

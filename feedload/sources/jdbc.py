"""JDBC source and sink for relational databases.

Reads are partitioned on a numeric column so that each executor reads one
range; writes overwrite the table and pass table-creation options through.
The JDBC driver jar of the database must be on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, props: Mapping[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table; with ``column`` and bounds, in ``num_partitions`` parallel ranges."""
    properties = dict(props or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if lower is None or upper is None or not num_partitions:
        raise ValueError("partitioned reads need lower, upper and num_partitions")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "overwrite",
              props: Mapping[str, str] | None = None, create_options: str | None = None,
              column_types: str | None = None) -> None:
    """Write a table over JDBC, passing table-creation options and column types.

    ``column_types`` (e.g. ``"name VARCHAR(200)"``) avoids dialect default
    text types that some databases cannot filter on.
    """
    writer = df.write.mode(mode)
    if create_options:
        writer = writer.option("createTableOptions", create_options)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(props or {}))

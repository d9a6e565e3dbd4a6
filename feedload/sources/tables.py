"""Reading the exchange tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of files).
Columns are selected and cast to the declared layout, so a job sees the same
types whatever writer produced the files, and Catalyst can still prune the
scan down to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared layout of every table the jobs read.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "exchange": [("wf_id", "bigint"), ("wf_name", "string"), ("wf_key", "string"),
                 ("wf_data", "string")],
    "inbox": [("file_id", "bigint"), ("wf_id", "bigint"), ("wf_name", "string"),
              ("wf_key", "string"), ("wf_data", "string")],
    "ledger": [("insert_time", "timestamp_ntz"), ("type", "string"), ("wf_name", "string"),
               ("cnt", "bigint"), ("sum_len", "bigint"), ("wf_data", "string"),
               ("wf_key", "string"), ("wf_id", "bigint")],
    "postings": [("insert_time", "timestamp_ntz"), ("posting_id", "bigint"),
                 ("account_id", "bigint"), ("amount_cents", "bigint"), ("currency", "string"),
                 ("posted_at", "timestamp_ntz"), ("memo", "string"), ("wf_key", "string"),
                 ("wf_id", "bigint")],
    "feed_specs": [("feed", "string"), ("target", "string"), ("mode", "string"),
                   ("key_cols", "array<string>"), ("merge_policy", "string"),
                   ("version_col", "string"), ("sign_col", "string"),
                   ("field_names", "array<string>"), ("field_types", "array<string>"),
                   ("check_in", "boolean"), ("check_out", "boolean"), ("consume", "boolean")],
    "staff": [("id", "bigint"), ("first_name", "string"), ("second_name", "string"),
              ("team", "string"), ("salary", "int"),
              ("profile", "struct<gender:string,age:string>"), ("dep_id", "bigint")],
    "departments": [("id", "bigint"), ("dep_name", "string")],
    "tabular_export": [("a", "string"), ("b", "string"), ("c", "date"), ("d", "double"),
                       ("insert_time", "timestamp_ntz")],
}


def ddl(name: str) -> str:
    """The layout of a table as a DDL schema string."""
    return ", ".join(f"{col} {typ}" for col, typ in LAYOUTS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a DataFrame to a table's declared layout."""
    return df.select(*[F.col(col).cast(typ).alias(col) for col, typ in LAYOUTS[name]])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder in its declared layout."""
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, name) if name in LAYOUTS else df


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]

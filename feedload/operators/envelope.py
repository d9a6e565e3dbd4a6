"""The envelope: packing typed rows, manifests and sealing batches.

An envelope row is ``(wf_id, wf_name, wf_key, wf_data)``: batch id, feed,
slice key and JSON payload.  Rows of the control feed carry manifests: one per
(batch, feed, slice) with its row count and payload byte lengths, plus one
batch manifest per batch whose ``wf_name`` is the control feed itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload import CONTROL_FEED, DECLARED
from feedload.functions.json import json_field, parse_doc
from feedload.functions.text import byte_length, json_object, ntz_literal, ntz_text, render

ENVELOPE_COLUMNS = ["wf_id", "wf_name", "wf_key", "wf_data"]


def data_rows(env: DataFrame) -> DataFrame:
    """Envelope rows of the data feeds (everything but the control feed)."""
    return env.filter(F.col("wf_name") != F.lit(CONTROL_FEED))


def control_rows(env: DataFrame) -> DataFrame:
    """Envelope rows of the control feed (the manifests)."""
    return env.filter(F.col("wf_name") == F.lit(CONTROL_FEED))


MANIFEST_FIELDS = {"m_type": ("type", "string"), "m_wf_name": ("wf_name", "string"),
                   "m_wf_key": ("wf_key", "string"), "m_cnt": ("cnt", "long"),
                   "m_sum_len": ("sum_len", "long"), "m_min_len": ("min_len", "long"),
                   "m_max_len": ("max_len", "long")}


def with_manifest(df: DataFrame, on_missing: str = "default", *names: str) -> DataFrame:
    """Add parsed manifest fields (``m_*``) to rows whose wf_data is a manifest.

    ``wf_name`` and ``wf_key`` name the described slice; counts and lengths
    are 64-bit.  Missing values take the loader defaults unless
    ``on_missing='null'``.  The payload is parsed once per row.
    """
    wanted = names or tuple(MANIFEST_FIELDS)
    parsed = df.withColumn("_doc", parse_doc("wf_data"))
    doc = F.col("_doc")
    return parsed.select(*[F.col(c) for c in df.columns],
                         *[json_field(doc, MANIFEST_FIELDS[n][0], MANIFEST_FIELDS[n][1],
                                      on_missing).alias(n) for n in wanted])


def pack_envelope(df: DataFrame, feed: str, batch: Column | str, key: Column | str,
                  fields: list[str]) -> DataFrame:
    """Turn typed rows into envelope rows with a JSON payload of ``fields``.

    Field order is kept, NULL fields are left out and timestamps are written
    as 'YYYY-MM-DD HH:MM:SS'.  Several feeds pack into one table with
    ``unionByName``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    payload = json_object(*[(name, _json_value(F.col(name), types[name])) for name in fields])
    batch_col = F.col(batch) if isinstance(batch, str) else batch
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(batch_col.cast("bigint").alias("wf_id"), F.lit(feed).alias("wf_name"),
                     key_col.cast("string").alias("wf_key"), payload.alias("wf_data"))


def _json_value(col: Column, dtype) -> Column:
    from pyspark.sql import types as T
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return render(col, dtype)
    return col


def build_manifest(env: DataFrame) -> DataFrame:
    """Per (batch, feed, slice) of the data rows: row count and payload bytes.

    Duplicates count.  Lengths are UTF-8 bytes of wf_data.  The aggregation
    is partial (map-side), so a hot slice costs no more than a cold one.
    """
    length = byte_length("wf_data")
    return (data_rows(env)
            .groupBy("wf_id", "wf_name", "wf_key")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.sum(length).cast("bigint").alias("sum_len"),
                 F.min(length).alias("min_len"),
                 F.max(length).alias("max_len")))


def manifest_payload(wf_name: Column, wf_key: Column, cnt: Column, sum_len: Column,
                     min_len: Column, max_len: Column, elapsed: Column) -> Column:
    """The manifest JSON: type, slice, count and lengths, then elapsed time."""
    return json_object(("type", F.lit("OUT")), ("wf_name", wf_name), ("wf_key", wf_key),
                       ("cnt", cnt), ("sum_len", sum_len), ("min_len", min_len),
                       ("max_len", max_len), ("time", elapsed))


def seal_batches(env: DataFrame, sent_ts, elapsed: str = "0") -> DataFrame:
    """Append manifests to data rows: one per slice and one per batch.

    The batch manifest names the control feed, its count is the number of
    manifest rows of the batch including itself, and its lengths roll up the
    slices.  Control rows carry the seal time as their ``wf_key``.
    """
    sent_text = ntz_text(ntz_literal(sent_ts))
    slices = build_manifest(env)
    batches = (slices.groupBy("wf_id")
               .agg((F.count(F.lit(1)) + 1).alias("cnt"),
                    F.sum("sum_len").cast("bigint").alias("sum_len"),
                    F.min("min_len").alias("min_len"),
                    F.max("max_len").alias("max_len"))
               .select("wf_id", F.lit(CONTROL_FEED).alias("wf_name"),
                       sent_text.alias("wf_key"), "cnt", "sum_len", "min_len", "max_len"))
    manifests = slices.unionByName(batches).select(
        "wf_id", F.lit(CONTROL_FEED).alias("wf_name"), sent_text.alias("wf_key"),
        manifest_payload(F.col("wf_name"), F.col("wf_key"), F.col("cnt"), F.col("sum_len"),
                         F.col("min_len"), F.col("max_len"), F.lit(elapsed)).alias("wf_data"))
    return env.select(*ENVELOPE_COLUMNS).unionByName(manifests)


def next_batch_id(ledger: DataFrame, offset: int = 1) -> int:
    """The greatest ledger batch id plus ``offset`` (``offset`` when the ledger is empty)."""
    latest = ledger.agg(F.max("wf_id")).first()[0]
    return int(latest or 0) + offset


def renumber_batches(df: DataFrame, first: int, column: str = "wf_id") -> DataFrame:
    """Map the distinct batch ids of ``df``, ascending, to first, first+1, ...

    Ranks come from a distributed sort of the distinct ids (zipWithIndex), so
    no single task has to hold all of them; the mapping (one row per batch)
    is joined back.
    """
    spark = df.sparkSession
    ids = df.select(column).distinct().orderBy(column)
    mapping = spark.createDataFrame(
        ids.rdd.zipWithIndex().map(lambda pair: (pair[0][0], first + pair[1])),
        "old_id_ bigint, new_id_ bigint")
    return (df.join(mapping, df[column] == mapping["old_id_"])
            .withColumn(column, F.col("new_id_")).drop("old_id_", "new_id_"))


def slice_declarations(env: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Distinct declared (wf_id, wf_name, wf_key, cnt) of the data slices.

    They come from staged manifest rows (the slice named in the payload) and,
    when a ledger is given, from its declared rows (the payload's slice key).
    """
    staged = (with_manifest(control_rows(env), "default", "m_wf_name", "m_wf_key", "m_cnt")
              .filter(F.col("m_wf_name") != F.lit(CONTROL_FEED))
              .select("wf_id", F.col("m_wf_name").alias("wf_name"),
                      F.col("m_wf_key").alias("wf_key"), F.col("m_cnt").alias("cnt")))
    if ledger is None:
        return staged.distinct()
    registered = (with_manifest(ledger.filter((F.col("type") == F.lit(DECLARED))
                                              & (F.col("wf_name") != F.lit(CONTROL_FEED))),
                                "default", "m_wf_key")
                  .select("wf_id", "wf_name", F.col("m_wf_key").alias("wf_key"), "cnt"))
    return staged.unionByName(registered).distinct()

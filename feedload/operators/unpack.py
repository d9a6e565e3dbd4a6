"""Unpacking envelope payloads into typed target rows, and payload validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.functions.text import ntz_literal
from feedload.functions.json import (DATE_TEXT, INTEGER_TEXT, SPARK_TYPES, TIMESTAMP_TEXT,
                                     field_problem, is_object, json_field, parse_doc)


def unpack_payload(env: DataFrame, feed: str, fields: Sequence[tuple[str, str]],
                   load_ts=None, on_missing: str = "default", distinct: bool = True,
                   also: Sequence[str] = ()) -> DataFrame:
    """Typed rows of one feed: ``insert_time``, the payload fields, wf_key, wf_id.

    ``fields`` lists (name, type) in payload order with types long, int,
    string, date or timestamp.  Absent or unreadable values take the loader
    defaults (0, '' or the epoch).  Exact duplicates are removed after the
    projection, as the loader does, unless ``distinct=False``.  Without a
    ``load_ts`` the ``insert_time`` column is left out.  Columns named in ``also`` are kept.
    """
    rows = (env.filter(F.col("wf_name") == F.lit(feed))
            .select("wf_key", "wf_id", *also, parse_doc("wf_data").alias("_doc")))
    doc = F.col("_doc")
    typed = [json_field(doc, name, ftype, on_missing).cast(SPARK_TYPES[ftype]).alias(name)
             for name, ftype in fields]
    head = [] if load_ts is None else [ntz_literal(load_ts).alias("insert_time")]
    out = rows.select(*head, *typed, F.col("wf_key"), F.col("wf_id"), *also)
    return out.distinct() if distinct else out


def value_problem(value: Column, ftype: Column) -> Column:
    """'missing_field', 'bad_value' or NULL for one value given as a VARIANT.

    ``ftype`` is a column holding the declared type name, so one expression
    checks every field of every feed.
    """
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    is_text = kind == F.lit("STRING")
    integer_text = is_text & text.rlike(INTEGER_TEXT)
    readable = (
        F.when(ftype == "long", (kind == "BIGINT") | (integer_text
                                                      & text.try_cast("bigint").isNotNull()))
        .when(ftype == "int", F.try_variant_get(value, "$", "int").isNotNull()
              & ((kind == "BIGINT") | integer_text))
        .when(ftype == "string", is_text)
        .when(ftype == "date", is_text & text.rlike(DATE_TEXT)
              & text.try_cast("date").isNotNull())
        .when(ftype == "timestamp", is_text & text.rlike(TIMESTAMP_TEXT)
              & text.try_cast("timestamp_ntz").isNotNull())
        .otherwise(F.lit(False)))
    return (F.when(value.isNull() | (kind == F.lit("VOID")), F.lit("missing_field"))
            .when(~readable, F.lit("bad_value")))


def first_problem(doc: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """The first field (in payload order) a document cannot give, with its defect.

    A struct (defect, field): 'unparsable' when the document is not one JSON
    object, else 'missing_field' or 'bad_value' for the first offending
    field; NULL when every field reads.
    """
    problems = [F.when(field_problem(doc, name, ftype).isNotNull(),
                       F.struct(field_problem(doc, name, ftype).alias("defect"),
                                F.lit(name).alias("field")))
                for name, ftype in fields]
    unparsable = F.struct(F.lit("unparsable").alias("defect"),
                          F.lit(None).cast("string").alias("field"))
    none = F.lit(None).cast("struct<defect:string,field:string>")
    return F.when(~is_object(doc), unparsable).otherwise(F.coalesce(*problems, none))


def payload_defects(env: DataFrame, feeds: dict[str, Sequence[tuple[str, str]]]) -> DataFrame:
    """Staged payloads that a feed's spec cannot read.

    ``feeds`` maps a feed name to its (field, type) list in payload order.
    Defects: 'unparsable' (not one JSON object), 'missing_field' (absent or
    JSON null) and 'bad_value' (not readable as the declared type), with the
    first offending field in payload order.  One row per distinct defective
    envelope row with its number of copies.  Only feeds with a spec are
    checked; extra fields are allowed.

    One scan parses each payload into a map of field -> VARIANT and pairs it
    with its feed's declared fields (a fixed, small list, broadcast), so
    every field is checked where the row is read.  Only problems are
    shuffled, to pick each row's first problem and count its copies: clean
    payloads never leave their task.
    """
    if not feeds:
        raise ValueError("no feed specs given")
    spark = env.sparkSession
    declared = F.broadcast(spark.createDataFrame(
        [(feed, pos, name, ftype) for feed, fields in feeds.items()
         for pos, (name, ftype) in enumerate(fields)],
        "wf_name string, pos int, field string, ftype string"))
    row = ["wf_id", "wf_name", "wf_key", "wf_data"]
    parsed = (env.filter(F.col("wf_name").isin(*feeds)).select(*row)
              .withColumn("_doc", parse_doc("wf_data"))
              .withColumn("_obj", is_object(F.col("_doc"))))
    unparsable = (parsed.filter(~F.col("_obj")).groupBy(*row)
                  .agg(F.count(F.lit(1)).alias("copies"))
                  .select(*row, F.lit("unparsable").alias("defect"),
                          F.lit(None).cast("string").alias("field"), "copies"))
    fields = (parsed.filter(F.col("_obj"))
              .withColumn("_map", F.try_variant_get(F.col("_doc"), "$", "map<string,variant>"))
              .join(declared, "wf_name"))
    problems = (fields.select(*row, "pos", "field",
                              value_problem(F.element_at("_map", F.col("field")), F.col("ftype"))
                              .alias("defect"))
                .filter(F.col("defect").isNotNull()))
    # Identical rows have identical problems, so copies per (row, field) are
    # the row's copies.
    per_field = problems.groupBy(*row, "pos", "field", "defect").agg(
        F.count(F.lit(1)).alias("copies"))
    first = (per_field.groupBy(*row)
             .agg(F.min(F.struct("pos", "defect", "field", "copies")).alias("_f"))
             .select(*row, F.col("_f.defect").alias("defect"), F.col("_f.field").alias("field"),
                     F.col("_f.copies").alias("copies")))
    return unparsable.unionByName(first)


__all__ = ["unpack_payload", "payload_defects", "first_problem", "value_problem"]

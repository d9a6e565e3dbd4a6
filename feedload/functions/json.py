"""Typed extraction of top-level fields from JSON payload text.

Payloads are parsed once per row into a VARIANT (``try_parse_json``), so a
document that does not parse is a SQL NULL and every field of it is absent.
Each field is then read by kind: a JSON integer or a quoted integer for
``long``/``int``, a JSON string for ``string``, and strictly formatted date and
timestamp text.  Anything else (absent, JSON null, wrong kind, out of range)
takes the loader default, or NULL with ``on_missing="null"``.

Everything here is a JVM-side column expression; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload field types and the Spark SQL type each one becomes.
SPARK_TYPES = {
    "long": "bigint",
    "int": "int",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp_ntz",
}

# Loader defaults for absent or unreadable values, as SQL literals.
DEFAULTS = {
    "long": "CAST(0 AS BIGINT)",
    "int": "CAST(0 AS INT)",
    "string": "''",
    "date": "DATE'1970-01-01'",
    "timestamp": "TIMESTAMP_NTZ'1970-01-01 00:00:00'",
}


def default_value(ftype: str) -> Column:
    """The loader default of a field type as a column."""
    return F.expr(DEFAULTS[ftype])

INTEGER_TEXT = r"^-?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def parse_doc(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not one valid document.

    The parser stops at the end of the first document, so the text is parsed as
    the only element of an array: whatever follows the document then breaks it.
    Only a text with a closing bracket could end that array itself; such a text
    must also parse as a member of an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & (
        ~F.contains(text, F.lit("]"))
        | F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def is_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object (never NULL)."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def _path(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"unsupported JSON field name {name!r}")
    return f"$.{name}"


def field_kind(doc: Column, name: str) -> Column:
    """Kind of a top-level value: BIGINT, STRING, VOID (JSON null), DECIMAL(..) ...

    NULL when the field is absent or the document is not an object.
    """
    return F.schema_of_variant(F.try_variant_get(doc, _path(name), "variant"))


def field_text(doc: Column, name: str) -> Column:
    """The field's value as text: a string decoded, other scalars as written."""
    return F.try_variant_get(doc, _path(name), "string")


def read_field(doc: Column, name: str, ftype: str) -> Column:
    """The field read as ``ftype``, NULL when it cannot be read that way."""
    kind = field_kind(doc, name)
    text = field_text(doc, name)
    is_text = kind == F.lit("STRING")
    if ftype in ("long", "int"):
        sql_type = SPARK_TYPES[ftype]
        return (F.when(kind == F.lit("BIGINT"), F.try_variant_get(doc, _path(name), sql_type))
                .when(is_text & text.rlike(INTEGER_TEXT), text.try_cast(sql_type)))
    if ftype == "string":
        return F.when(is_text, text)
    if ftype == "date":
        return F.when(is_text & text.rlike(DATE_TEXT), text.try_cast("date"))
    if ftype == "timestamp":
        return F.when(is_text & text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    raise ValueError(f"unknown field type {ftype!r}")


def json_field(doc: Column, name: str, ftype: str, on_missing: str = "default") -> Column:
    """Read a field with the loader's default (0, '' or the epoch) or NULL."""
    value = read_field(doc, name, ftype)
    if on_missing == "null":
        return value
    if on_missing != "default":
        raise ValueError("on_missing must be 'default' or 'null'")
    return F.coalesce(value, default_value(ftype))


def field_problem(doc: Column, name: str, ftype: str) -> Column:
    """'missing_field', 'bad_value' or NULL for one declared field."""
    kind = field_kind(doc, name)
    return (F.when(kind.isNull() | (kind == F.lit("VOID")), F.lit("missing_field"))
            .when(read_field(doc, name, ftype).isNull(), F.lit("bad_value")))

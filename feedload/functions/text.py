"""Text helpers: byte lengths, whole-row text, JSON objects and splitting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or its text, whatever the session zone.

    The value is written as wall-clock text and cast, so no time zone is
    applied on the way (a plain datetime literal would pass through one).
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def byte_length(col: Column | str) -> Column:
    """UTF-8 byte length as a 64-bit integer."""
    return F.octet_length(F.col(col) if isinstance(col, str) else col).cast("bigint")


def ntz_text(col: Column) -> Column:
    """A ``timestamp_ntz`` as 'YYYY-MM-DD HH:MM:SS' text, without any time zone.

    Casting to text keeps the wall clock as stored; ``date_format`` would pass
    the value through the session zone, which moves times inside a DST gap.
    """
    return F.substring(col.cast("timestamp_ntz").cast("string"), 1, 19)


def render(col: Column, dtype: T.DataType) -> Column:
    """A value as plain text: numbers in decimal, timestamps to the second."""
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_text(col)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, TIMESTAMP_FORMAT)
    if isinstance(dtype, T.DateType):
        return col.cast("string")
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """All columns concatenated without separators; NULL contributes nothing."""
    names = columns or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("", *[render(F.col(n), fields[n]) for n in names])


def json_object(*pairs: tuple[str, Column]) -> Column:
    """A JSON object text with keys in the given order and no spaces.

    NULL values are left out, as ``to_json`` does.
    """
    return F.to_json(F.struct(*[value.alias(key) for key, value in pairs]))


def json_string_object(*pairs: tuple[str, Column]) -> Column:
    """A JSON object whose values are all strings, keys in the given order."""
    return json_object(*[(key, value.cast("string")) for key, value in pairs])


def split_part(col: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of splitting on a literal separator.

    Pieces are not trimmed; a missing piece is NULL rather than an error.
    """
    pattern = "".join("\\" + c if not c.isalnum() else c for c in sep)
    column = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(column, pattern), index)


def format_text(fmt: str, *cols: Column) -> Column:
    """printf-style formatting with %d and %s."""
    return F.format_string(fmt, *cols)

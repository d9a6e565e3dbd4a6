"""Column expressions used by the operators."""

from feedload.functions.json import (DEFAULTS, SPARK_TYPES, default_value, field_kind,
                                     field_problem, is_object, json_field, parse_doc,
                                     read_field)
from feedload.functions.text import (byte_length, format_text, json_object,
                                     json_string_object, render, row_text, split_part)

__all__ = [
    "DEFAULTS", "SPARK_TYPES", "default_value", "field_kind", "field_problem", "is_object", "json_field",
    "parse_doc", "read_field", "byte_length", "format_text", "json_object",
    "json_string_object", "render", "row_text", "split_part",
]

"""Names for working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name

"""Column functions that take one value at a time and hold few of them in memory.

Arrow data stays as it comes; only a small portion of it is ever turned into
Python objects, however many rows arrive together and however long texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F

ARROW_TYPES = {"binary": pa.binary(), "string": pa.string(), "double": pa.float64(),
               "long": pa.int64()}
PORTION = 128  # rows


def each_value(function: Callable, returns: str) -> Callable:
    """A function of a column that gives ``function`` of every value; a null arrives as None."""
    kind = ARROW_TYPES[returns]

    @F.arrow_udf(returns)
    def mapped(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start in range(0, len(column), PORTION):
                yield pa.array(map(function, column.slice(start, PORTION).to_pylist()), kind)

    return mapped

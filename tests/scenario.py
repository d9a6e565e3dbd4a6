"""A small exchange made up for the tests: three batches of four feeds of a weather service.

``sensors`` is upserted by id, ``readings`` replaces slices by partition,
``tariffs`` deletes and inserts slices, and ``remarks`` has no spec.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.operators.envelope import pack_envelope, seal_batches
from feedload.plans.feeds import read_specs
from feedload.sources.tables import ddl

SEAL_TS = dt.datetime(2031, 5, 20, 6, 30, 0)
LOAD_TS = dt.datetime(2031, 5, 20, 7, 0, 0)

# Per feed, what each (batch, slice) holds: the numbers of its rows.
FEEDS = {
    "sensors": {(11, "2031-05-02"): range(100, 106), (12, "2031-05-03"): range(103, 108),
                (14, "2031-05-07"): range(107, 111)},
    "readings": {(11, "2031-05-02"): range(1, 8), (12, "2031-05-06"): range(40, 43)},
    "tariffs": {(11, "2031-05-01"): range(5), (14, "2031-05-04"): range(20, 22)},
    "remarks": {(12, "2031-05-03"): range(3)},
}
DATA_ROWS = sum(len(rows) for slices in FEEDS.values() for rows in slices.values())
SLICES = sum(len(slices) for slices in FEEDS.values())
BATCHES = (11, 12, 14)


def rows_of(feed: str, batch: int | None = None) -> int:
    return sum(len(rows) for (b, _), rows in FEEDS[feed].items() if batch in (None, b))


def feeds_in(batch: int) -> int:
    return sum(any(b == batch for b, _ in slices) for slices in FEEDS.values())


def data_envelope(spark: SparkSession) -> DataFrame:
    """The unsealed data rows of all feeds."""
    out = None
    for feed, slices in FEEDS.items():
        rows = [(batch, key, n) for (batch, key), numbers in slices.items() for n in numbers]
        df = spark.createDataFrame(rows, "batch bigint, slice string, num int")
        fields = (["taken_at", "degrees"] if feed == "readings" else ["num", "label"])
        df = df.select("batch", "slice", "num", F.concat(F.lit("no. "), "num").alias("label"),
                       F.lit("2031-05-19 23:15:00").cast("timestamp_ntz").alias("taken_at"),
                       F.col("num").alias("degrees"))
        packed = pack_envelope(df, feed, "batch", "slice", fields)
        out = packed if out is None else out.unionByName(packed)
    return out


def sealed(spark: SparkSession) -> DataFrame:
    return seal_batches(data_envelope(spark), SEAL_TS)


SPEC_ROWS = [
    ("sensors", "sensor_list", "optimize", ["num"], "replacing", "wf_id", None,
     ["num", "label"], ["int", "string"], True, True, True),
    ("readings", "reading_log", "drop", ["wf_key"], None, None, None,
     ["taken_at", "degrees"], ["timestamp", "int"], True, True, True),
    ("tariffs", "tariff_list", "delete", ["wf_key"], None, None, None,
     ["num", "label"], ["int", "string"], True, True, True),
]


def spec_table(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or SPEC_ROWS, ddl("feed_specs"))


def specs(spark: SparkSession, rows=None):
    return read_specs(spec_table(spark, rows))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ddl("ledger"))

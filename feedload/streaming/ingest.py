"""Structured Streaming ingestion of envelope rows.

Envelope files arrive in an inbox folder.  A streaming query appends their
rows, exactly once, to a staging log (a Parquet sink with a checkpoint; the
sink's commit log makes a replayed micro-batch write nothing twice).  After
each trigger (``availableNow``: drain what has arrived, one run at a time)
batch jobs read the committed log:

* ``SliceMonitor`` keeps every slice's staged count in streaming state and
  compares it with its declared count;
* ``StreamLoader`` loads each batch of a feed whose manifest and declared
  rows have all arrived, audits it and records it as consumed, so the
  staging seen by later triggers no longer holds it.

The checkpoint, the staging log, the ledger and the consumed-batch table are
the only state; after a stop, a restart continues where the commit logs end.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from feedload import CONTROL_FEED
from feedload.functions.text import ntz_literal
from feedload.operators import reconcile
from feedload.operators.envelope import data_rows, slice_declarations
from feedload.plans.feeds import FeedSpec
from feedload.plans.loader import LEDGER, LoadResult, load_feed
from feedload.sources.store import TableStore
from feedload.sources.tables import ddl

CONSUMED = "consumed_batches"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder (through the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


# What one micro-batch reads at most, unless a number of files is given.
BYTES_PER_TRIGGER = 256 << 20


def envelope_stream(spark: SparkSession, inbox: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows of the Parquet files arriving in ``inbox`` (or one file) as a stream.

    Micro-batches are cut by size, since each has a fixed cost: many small files
    that wait together share one.
    """
    reader = spark.readStream.schema(ddl("exchange"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    source = inbox
    if not is_directory(spark, inbox):
        # A single file streams as the one matching file of its folder.
        source, name = inbox.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a streaming query has committed to a Parquet folder; empty before its first commit."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class StagingLog:
    """The exactly-once staging log fed by a streaming query from an inbox."""

    def __init__(self, spark: SparkSession, inbox: str, root: str,
                 files_per_trigger: int | None = None):
        self.spark = spark
        self.inbox = inbox
        self.path = f"{root}/staging_log"
        self.checkpoint = f"{root}/_checkpoints/staging_log"
        self.files_per_trigger = files_per_trigger

    def trigger(self) -> int:
        """Drain what has arrived in the inbox; return the number of rows appended."""
        query = (envelope_stream(self.spark, self.inbox, self.files_per_trigger)
                 .writeStream.format("parquet")
                 .option("checkpointLocation", self.checkpoint)
                 .partitionBy("wf_name")
                 .trigger(availableNow=True)
                 .start(self.path))
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(f"staging stream failed: {exc}")
        return sum(p.get("numInputRows", 0) for p in query.recentProgress)

    def rows(self) -> DataFrame:
        """Committed staging rows (only files the sink's commit log lists)."""
        return read_log(self.spark, self.path, ddl("exchange")).select(
            "wf_id", "wf_name", "wf_key", "wf_data")


def complete_batches(staged: DataFrame, ledger: DataFrame, feed: str) -> DataFrame:
    """Batch ids of a feed whose slices are all declared and fully staged."""
    ready = reconcile.batch_readiness(staged, ledger)
    return ready.filter((F.col("wf_name") == F.lit(feed)) & F.col("complete")).select("wf_id")


def _running_counts(key, batches, state):
    """State of a slice's part: rows seen so far; emits its new total once per micro-batch."""
    total = state.get[0] if state.exists else 0
    for batch in batches:
        total += len(batch)
    state.update((total,))
    yield pd.DataFrame({"wf_id": [key[0]], "wf_name": [key[1]], "wf_key": [key[2]],
                        "part": [key[3]], "wf_cnt": [total]})


# Each slice is counted in this many parts, so that several tasks share a hot one.
SLICE_PARTS = 16
COUNTS_DDL = "wf_id bigint, wf_name string, wf_key string, part int, wf_cnt bigint"


class SliceMonitor:
    """Slice verdicts kept up to date, micro-batch by micro-batch, as envelope rows stream in.

    Two streaming queries read the inbox.  One keeps each slice's staged row
    count in streaming state and appends the new totals of the slices a
    micro-batch touched to a counts log; the other appends the declarations
    of arriving manifest rows to a declarations log.  The state store and the
    sinks' commit logs are checkpointed, so a restart neither loses nor
    counts a row twice.  The verdict joins each slice's latest total with
    the declarations and the ledger's declared rows.
    """

    def __init__(self, spark: SparkSession, inbox: str, root: str, ledger: DataFrame,
                 files_per_trigger: int | None = None):
        self.spark = spark
        self.inbox = inbox
        self.root = root
        self.ledger = ledger
        self.files_per_trigger = files_per_trigger
        self.counts_path = f"{root}/slice_counts"
        self.declared_path = f"{root}/declared_slices"

    def trigger(self) -> int:
        """Drain what has arrived; return the number of envelope rows read."""
        rows = envelope_stream(self.spark, self.inbox, self.files_per_trigger)
        # Payloads only choose the part: they are neither shuffled nor seen by Python.
        part = F.pmod(F.hash("wf_data"), F.lit(SLICE_PARTS)).alias("part")
        counts = (data_rows(rows).select(*reconcile.SLICE, part)
                  .groupBy(*reconcile.SLICE, "part")
                  .applyInPandasWithState(_running_counts, COUNTS_DDL, "wf_cnt bigint", "append",
                                          GroupStateTimeout.NoTimeout))
        declared = slice_declarations(rows)
        queries = [
            counts.writeStream.format("parquet")
            .option("checkpointLocation", f"{self.root}/_checkpoints/slice_counts")
            .trigger(availableNow=True).start(self.counts_path),
            declared.writeStream.format("parquet")
            .option("checkpointLocation", f"{self.root}/_checkpoints/declared_slices")
            .trigger(availableNow=True).start(self.declared_path),
        ]
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise RuntimeError(f"slice monitor stream failed: {query.exception()}")
        return sum(p.get("numInputRows", 0) for p in queries[1].recentProgress)

    def status(self) -> DataFrame:
        """Per staged slice and distinct declared count: latest staged total against declared."""
        counts = (read_log(self.spark, self.counts_path, COUNTS_DDL)
                  .groupBy(*reconcile.SLICE, "part").agg(F.max("wf_cnt").alias("wf_cnt"))
                  .groupBy(*reconcile.SLICE).agg(F.sum("wf_cnt").alias("wf_cnt")))
        streamed = read_log(self.spark, self.declared_path,
                            "wf_id bigint, wf_name string, wf_key string, cnt bigint")
        declared = streamed.unionByName(
            slice_declarations(self.spark.createDataFrame([], ddl("exchange")), self.ledger)
        ).distinct()
        return reconcile.compare_counts(counts, declared)

    def run(self, max_triggers: int | None = None) -> DataFrame:
        """Trigger until the inbox is drained; the verdicts reflect every micro-batch."""
        n = 0
        while max_triggers is None or n < max_triggers:
            n += 1
            if self.trigger() == 0:
                break
        return self.status()


class StreamLoader:
    """Loads a feed's batches into its target as soon as each batch is complete."""

    def __init__(self, log: StagingLog, store: TableStore, spec: FeedSpec):
        self.log = log
        self.store = store
        self.spec = spec
        store.create(CONSUMED, 
                     "wf_name string, wf_id bigint, wf_key string, consumed_at timestamp_ntz")

    def staging(self) -> DataFrame:
        """The staging log without the slices already loaded and consumed."""
        slices = ["wf_name", "wf_id", "wf_key"]
        return self.log.rows().join(self.store.read(CONSUMED).select(*slices), slices, "left_anti")

    def _consume(self, staged: DataFrame, load_ts: dt.datetime):
        def record(feed: str, batches: list[int]) -> None:
            slices = staged.filter((F.col("wf_name") == F.lit(feed)) & F.col("wf_id").isin(*batches))
            self.store.append(CONSUMED, slices.select("wf_name", "wf_id", "wf_key").distinct()
                              .withColumn("consumed_at", ntz_literal(load_ts)))
        return record

    def load_ready(self, load_ts: dt.datetime, gates: str = "off") -> LoadResult | None:
        """Load what complete batches of the feed have to load; None when there is nothing.

        A batch counts with all its slices, loaded ones too.  When a further
        slice and its manifest row arrive later, the batch is complete again
        and that slice loads.
        """
        staged, own = self.staging(), F.col("wf_name") == F.lit(self.spec.feed)
        complete = complete_batches(
            self.log.rows().filter(own | (F.col("wf_name") == F.lit(CONTROL_FEED))),
            self.store.read(LEDGER), self.spec.feed)
        waiting = staged.filter(own).select("wf_id").distinct()
        ready = sorted(r[0] for r in complete.join(waiting, "wf_id").select("wf_id").collect())
        if not ready:
            return None
        return load_feed(self.store, self.spec, load_ts, gates, batches=ready, staging=staged,
                         consume=self._consume(staged, load_ts))

    def run(self, first_load_ts: dt.datetime, step: dt.timedelta = dt.timedelta(seconds=1),
            gates: str = "off", max_triggers: int | None = None) -> list[LoadResult]:
        """Trigger, then load what is complete, until a trigger brings nothing new."""
        results = []
        load_ts = first_load_ts
        n = 0
        while max_triggers is None or n < max_triggers:
            n += 1
            arrived = self.log.trigger()
            result = self.load_ready(load_ts, gates)
            if result is not None:
                results.append(result)
                load_ts = load_ts + step
            if arrived == 0:
                break
        return results

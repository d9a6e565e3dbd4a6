"""Streaming jobs: the exchange table streamed in as arriving envelope files."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from feedload.plans.context import (POSTINGS_COLUMNS, POSTINGS_FEED, POSTINGS_ORDER,
                                    next_load_time, table)
from feedload.plans.feeds import read_specs
from feedload.plans.loader import LEDGER, merged_state
from feedload.session import new_run_dir
from feedload.sources.store import BY_WRITE, TableStore
from feedload.sources.tables import ddl, table_path
from feedload.streaming.ingest import SliceMonitor, StagingLog, StreamLoader


def stream_slice_status(spark: SparkSession, folder: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Slice verdicts after the exchange table has streamed in and drained."""
    monitor = SliceMonitor(spark, table_path(folder, "exchange"), new_run_dir(spark, "slice_status"),
                           table(spark, folder, "ledger"), files_per_trigger)
    return monitor.run()


def exchange_stream(spark: SparkSession, folder: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """The postings target after streaming the exchange table in and loading complete batches."""
    root = new_run_dir(spark, "exchange_stream")
    ledger, postings = table(spark, folder, "ledger"), table(spark, folder, "postings")
    spec = read_specs(table(spark, folder, "feed_specs"))[POSTINGS_FEED]
    spec = dataclasses.replace(spec, tiebreak=POSTINGS_ORDER[1:])
    store = TableStore(spark, root)
    store.create(LEDGER, ddl("ledger"), partition_by=BY_WRITE)
    store.append(LEDGER, ledger)
    store.create(spec.target, spec.schema_ddl(), partition_by=BY_WRITE)
    store.append(spec.target, postings)
    log = StagingLog(spark, table_path(folder, "exchange"), root, files_per_trigger)
    StreamLoader(log, store, spec).run(next_load_time(ledger, postings))
    return merged_state(spec, store.read(spec.target)).select(*POSTINGS_COLUMNS)

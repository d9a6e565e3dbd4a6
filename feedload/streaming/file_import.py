"""Streaming import of all feeds from CSV files: every arriving file is one import run.

Two streaming queries read the inbox.  One appends the files' rows to a staging
log, untouched.  The other keeps, for each slice, how many rows are staged and
how many are declared, and appends a load as soon as the two agree.  It sees no
payloads, and each task sums up its rows first, so a slice that holds a large
part of them is no burden.  Both sinks write exactly once.

``load`` then brings every load's rows into its feed's target, and audits them.  All
new runs are one write and appear with one catalog update, so after a stop the
missing ones load, and no others.  Rows that a later run replaces stay stored;
``read`` leaves them out.  Of runs that each empty the target and load the same
staged slices, only the newest is stored; all are audited.  A trigger therefore
costs what the new files hold; of what was imported before, only the names of
the runs are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedload import CONTROL_FEED
from feedload.functions.text import render
from feedload.operators.envelope import with_manifest
from feedload.operators.ledger import audit_rows
from feedload.operators.loads import reject_empty_keys
from feedload.operators.reconcile import SLICE
from feedload.operators.unpack import unpack_payload
from feedload.plans.feeds import FeedSpec
from feedload.plans.loader import merged_state, staged_key
from feedload.session import setting
from feedload.sources.files import READ_OPTIONS
from feedload.sources.store import BY_WRITE, TableStore
from feedload.sources.tables import ddl
from feedload.streaming.ingest import read_log

AUDITS = "audits"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SLICE_DDL = "wf_id bigint, wf_name string, wf_key string"
COUNTS_DDL = f"{SLICE_DDL}, run string, staged bigint, declared bigint"
# files: the runs whose rows make up the slice; complete is false when more rows than declared came
LOADS_DDL = f"{SLICE_DDL}, run string, files array<string>, complete boolean"
STATE_DDL = "staged bigint, declared bigint, declared_by string, files string"


def arriving_rows(spark: SparkSession, inbox: str) -> DataFrame:
    """Envelope rows of the CSV files in ``inbox``, with the ``run`` that each file is.

    Runs are named after their file's time and name, so they sort as files arrived.
    """
    run = F.concat_ws("-", F.unix_millis("_metadata.file_modification_time").cast("string"),
                      "_metadata.file_name")
    return (spark.readStream.schema(ddl("exchange")).options(**READ_OPTIONS).csv(inbox)
            .select("*", run.alias("run")))


def run_time(run: Column) -> Column:
    """The time that a run's rows are stamped with: its file's."""
    return F.timestamp_millis(F.substring_index(run, "-", 1).cast("bigint")).cast("timestamp_ntz")


def slice_counts(rows: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Staged and declared rows per slice and run of some feeds, summed up within each task."""
    declares = F.col("wf_name") == F.lit(CONTROL_FEED)
    parsed = with_manifest(rows.withColumn("wf_data", F.when(declares, F.col("wf_data"))), "default",
                           "m_wf_name", "m_wf_key", "m_cnt")
    either = lambda declared, staged, name: F.when(declares, declared).otherwise(staged).alias(name)
    counts = parsed.select(
        "wf_id", either(F.col("m_wf_name"), F.col("wf_name"), "wf_name"),
        either(F.col("m_wf_key"), F.col("wf_key"), "wf_key"), "run",
        either(F.lit(0), F.lit(1), "staged").cast("bigint").alias("staged"),
        either(F.col("m_cnt"), F.lit(-1), "declared").cast("bigint").alias("declared"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby([*SLICE, "run"], as_index=False).agg(
                {"staged": "sum", "declared": "max"})

    return counts.filter(F.col("wf_name").isin(*feeds)).mapInPandas(add_up, COUNTS_DDL)


def find_loads(consumed: dict[str, bool]) -> Callable:
    """The state function of a slice; ``consumed`` tells whether a feed's slices leave staging."""
    def loads(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        staged, declared, declared_by, files = state.get if state.exists else (0, -1, "", "")
        found = []
        runs = pd.concat(list(batches)).groupby("run").agg({"staged": "sum", "declared": "max"})
        for run, more, count in runs.sort_index().itertuples():
            if count >= 0 and run >= declared_by:
                declared, declared_by = int(count), run
            if more:
                staged, files = staged + int(more), f"{files}/{run}" if files else run
            complete = staged == declared and staged > 0
            if complete or not consumed[key[1]]:
                found.append((*key, run, files.split("/"), complete))
            if complete and consumed[key[1]]:
                staged, files = 0, ""
        state.update((staged, declared, declared_by, files))
        if found:
            yield pd.DataFrame(found, columns=[*SLICE, "run", "files", "complete"])

    return loads


def stored_runs(store: TableStore, table: str) -> set[str]:
    """The runs that a table holds rows of."""
    return {r[0] for r in store.read(table).select("run").distinct().collect()}


def in_runs(loads: DataFrame, runs: list[str]) -> DataFrame:
    """``loads`` once for each of the ``runs`` in which they are in force: from ``run`` to ``until``."""
    each = loads.sparkSession.createDataFrame([(r,) for r in runs], "in_run string")
    return loads.join(F.broadcast(each), (F.col("in_run") >= F.col("run")) & (
        F.col("until").isNull() | (F.col("in_run") < F.col("until")))).drop("run", "until").withColumnRenamed(
        "in_run", "run")


class FileImport:
    """Imports the feeds of ``specs`` from the files of an inbox into targets of their own."""

    def __init__(self, store: TableStore, specs: Iterable[FeedSpec], inbox: str):
        self.store, self.spark, self.inbox = store, store.spark, inbox
        self.specs = {s.feed: s for s in specs if s.feed != CONTROL_FEED}
        self.staging_path, self.loads_path = f"{store.root}/staging_log", f"{store.root}/slice_loads"
        store.create(AUDITS, f"{ddl('ledger')}, run string", partition_by=BY_WRITE)
        for spec in self.specs.values():
            store.create(spec.target, f"{spec.schema_ddl()}, run string", partition_by=BY_WRITE)

    def trigger(self) -> None:
        """Stage the files that have arrived, and find the slices that each completes."""
        # Spark would look at every file in a task of its own.
        with setting(self.spark, LISTING_TASKS, str(4 * self.spark.sparkContext.defaultParallelism)):
            rows = arriving_rows(self.spark, self.inbox)
            loads = slice_counts(rows, self.specs).groupBy(*SLICE).applyInPandasWithState(
                find_loads({f: s.consume for f, s in self.specs.items()}), LOADS_DDL, STATE_DDL,
                "append", GroupStateTimeout.NoTimeout)
            for name, log, path in (("staging", rows, self.staging_path), ("loads", loads, self.loads_path)):
                # One after the other: a load never names rows that aren't staged yet.
                query = (log.writeStream.format("parquet").partitionBy("wf_name")
                         .option("checkpointLocation", f"{self.store.root}/_checkpoints/{name}")
                         .trigger(availableNow=True).start(path))
                query.awaitTermination()

    def staged(self) -> DataFrame:
        """All rows that ever arrived, with their run."""
        return read_log(self.spark, self.staging_path, f"{ddl('exchange')}, run string")

    def rejected(self) -> DataFrame:
        """Staged rows that can't replace a slice, for want of a slice key."""
        keyed = [f for f, s in self.specs.items() if s.mode == "drop" and s.key_cols[0] == "wf_key"]
        return self.staged().filter(F.col("wf_name").isin(*keyed) & (F.col("wf_key") == ""))

    def loads(self) -> DataFrame:
        """Which slices load in which run, and the runs that brought their rows.

        Slices that stay in staging load again in every run while they are complete:
        up to the run ``until``, or to this day.
        """
        found = read_log(self.spark, self.loads_path, LOADS_DDL)
        stays = F.col("wf_name").isin(*[f for f, s in self.specs.items() if not s.consume])
        until = F.lead("run").over(Window.partitionBy(*SLICE).orderBy("run"))
        return found.filter(~stays).withColumn("until", F.lit(None).cast("string")).unionByName(
            found.filter(stays).withColumn("until", until).filter("complete"))

    def load(self, parallelism: int = 4) -> None:
        """Bring all loads that aren't in their targets yet into them, feed by feed."""
        loads = self.store.checkpoint(self.loads(), "loads")
        staying = {f: s.mode == "truncate" for f, s in self.specs.items() if not s.consume}
        runs = sorted(r[0] for r in self.staged().select("run").distinct().collect()) if staying else []
        own = lambda *feeds: F.col("wf_name").isin(*feeds)
        once = loads.filter(~own(*staying)).drop("until").unionByName(
            in_runs(loads.filter(own(*[f for f, anew in staying.items() if not anew])), runs))
        feeds = {f: (sorted(found), once.filter(own(f))) for f, found in
                 once.groupBy("wf_name").agg(F.collect_set("run")).collect()}  # a name for each run
        again = {}
        for feed in [f for f, anew in staying.items() if anew]:
            kept = loads.filter(own(feed))
            if loading := self._runs_in_force(kept, runs):
                again[feed] = loading, kept
                feeds[feed] = loading[-1:], in_runs(kept, loading[-1:])
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda f: self._load(self.specs[f], *feeds[f]), feeds))
        self._audit({f: (runs, None) for f, (runs, _) in feeds.items()} | again)

    @staticmethod
    def _runs_in_force(loads: DataFrame, runs: list[str]) -> list[str]:
        """The runs in which at least one of a feed's staying slices loads."""
        begin, end = (Counter(dict(loads.groupBy(c).count().collect())) for c in ("run", "until"))
        held, found = 0, []
        for run in runs:
            held += begin[run] - end[run]
            if held:
                found.append(run)
        return found

    def _rows(self, spec: FeedSpec, loads: DataFrame) -> DataFrame:
        """The rows that a feed's loads bring, with the ``run`` of the load."""
        which = loads.select(*SLICE, F.col("run").alias("load_run"), F.explode("files").alias("run"))
        rows = self.staged().filter(F.col("wf_name") == F.lit(spec.feed)).join(which, [*SLICE, "run"])
        if spec.mode == "drop":
            rows, _ = reject_empty_keys(rows, staged_key(spec))
        return unpack_payload(rows, spec.feed, spec.fields, also=["load_run"]).withColumnRenamed(
            "load_run", "run").withColumn("insert_time", run_time(F.col("run")))

    def _load(self, spec: FeedSpec, runs: list[str], loads: DataFrame) -> None:
        stored = stored_runs(self.store, spec.target)
        if new := [r for r in runs if r not in stored]:
            self.store.append(spec.target, self._rows(spec, loads.filter(F.col("run").isin(*new))))

    def _audit(self, loaded: dict[str, tuple[list[str], DataFrame | None]]) -> None:
        """Audit all runs that have no audit yet, also those of a load that was stopped before.

        ``loaded`` gives each feed's runs, and the loads of those whose target
        doesn't hold every run: their slices are measured once for all runs.
        """
        done = {tuple(r) for r in self.store.read(AUDITS).select("wf_name", "run").distinct().collect()}
        audits = []
        for feed, (runs, loads) in loaded.items():
            if late := [r for r in runs if (feed, r) not in done]:
                spec = self.specs[feed]
                if loads is None:
                    rows = self.store.read(spec.target).filter(F.col("run").isin(*late))
                    audits.append(audit_rows(rows, feed, None, columns=spec.columns, by=["run"]))
                else:
                    loads = loads.filter(F.col("until").isNull() | (F.col("until") > F.lit(late[0])))
                    slices = audit_rows(self._rows(spec, loads), feed, None, columns=spec.columns, by=["run"])
                    audits.append(in_runs(slices.join(loads.select(*SLICE, "run", "until"), [*SLICE, "run"]), late)
                                  .withColumn("insert_time", run_time(F.col("run"))))
        if audits:
            self.store.append(AUDITS, reduce(DataFrame.unionByName, audits))

    def read(self, feed: str) -> DataFrame:
        """A feed's target as it stands: without replaced rows, and merged if the feed merges."""
        spec = self.specs[feed]
        rows, keys = self.store.read(spec.target), list(spec.key_cols)
        if spec.mode == "truncate":
            last = rows.agg(F.max("run")).first()[0]
            rows = rows.filter(F.col("run") == F.lit(last))
        elif spec.mode in ("drop", "delete"):
            rows = rows.join(rows.groupBy(*keys).agg(F.max("run").alias("run")), [*keys, "run"])
        elif spec.mode == "optimize":
            # A slice that came again unchanged counts once.
            same = [c for c in spec.columns if c != "insert_time"]
            rows = merged_state(spec, rows.groupBy(*same).agg(F.max("insert_time").alias("insert_time"))
                                .select(*spec.columns))
        return rows.select(*spec.columns)

    def rows(self) -> DataFrame:
        """Every target's rows as (feed, values): the payload fields in their order, as text."""
        def texts(spec: FeedSpec) -> DataFrame:
            rows = self.read(spec.feed)
            return rows.select(F.lit(spec.feed).alias("feed"), F.array(
                *[render(F.col(f), rows.schema[f].dataType) for f in spec.field_names]).alias("values"))

        return reduce(DataFrame.unionAll, map(texts, self.specs.values()))

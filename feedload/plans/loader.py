"""The loader: one feed end to end, and the whole import as one restartable run.

Every load is recorded before its first visible write: its time, the staged
batches it takes and the version it publishes.  A load that finds an unfinished
record of its feed completes that load first, step by step (target, ledger,
staging), so a stopped run can simply be repeated in every mode.  The output
check runs before the target changes, so a refused load leaves no trace.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.json import json_field, parse_doc
from feedload.functions.text import ntz_literal
from feedload import AUDITED, CONTROL_FEED, DECLARED
from feedload.operators import ledger as ledger_ops, reconcile
from feedload.operators.envelope import control_rows
from feedload.operators.loads import reject_empty_keys
from feedload.operators.unpack import unpack_payload
from feedload.plans.feeds import MODES, POLICIES, FeedSpec
from feedload.sources.store import ARRIVAL, BY_WRITE, TableStore
from feedload.sources.tables import ddl

STAGING = "staging"
LEDGER = "ledger"
LOADS = "loads"
LOADS_DDL = ("feed string, load_ts timestamp_ntz, batches array<bigint>, arrivals array<string>, "
             "location string, finished boolean")
GATE_MODES = ("enforce", "report", "off")


class LoadRefused(RuntimeError):
    """A load stopped before writing: bad spec, failed gate or unknown mode."""


@dataclass
class LoadResult:
    store: TableStore
    spec: FeedSpec
    load_ts: dt.datetime
    batches: list[int]
    input_failures: int | None = None
    output_ok: bool | None = None
    rejected: int = 0

    @cached_property
    def audit(self) -> DataFrame:
        """The ledger's rows about this load."""
        return self.store.read(LEDGER).filter(own_audits(self.spec.feed, self.load_ts))

    @cached_property
    def state(self) -> DataFrame:
        """The whole target as read after the load; merged only when asked for."""
        return read_target(self.store, self.spec)

    @cached_property
    def summary(self) -> DataFrame:
        return ledger_ops.load_summary(self.state, self.load_ts)


@dataclass
class LoadRecord:
    """What a load set out to do, kept until it is finished."""

    feed: str
    load_ts: dt.datetime
    batches: list[int]
    arrivals: list[str] | None
    location: str | None = None


def open_store(spark: SparkSession, root: str, staging: DataFrame, ledger: DataFrame,
               targets: dict[str, tuple[DataFrame, list[str]]] | None = None) -> TableStore:
    """A store holding staging (partitioned by feed), the ledger and targets.

    ``staging`` and ``ledger`` are the current envelope and ledger rows, in
    their layouts; ``targets`` maps target names to (stored rows, partition
    columns): none if loads rewrite the target, ``BY_WRITE`` if they add to it.
    """
    store = TableStore(spark, root)
    store.create(STAGING, ddl("exchange"), partition_by=["wf_name"])
    store.create(LEDGER, ddl("ledger"), partition_by=BY_WRITE)
    loads = [(STAGING, staging), (LEDGER, ledger)]
    for name, (rows, partition_by) in (targets or {}).items():
        store.create_like(name, rows, partition_by)
        loads.append((name, rows))
    # The tables are independent, so their first writes run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        for future in [pool.submit(store.append, name, rows) for name, rows in loads]:
            future.result()
    return store


def _check_spec(spec: FeedSpec) -> None:
    if spec.mode is not None and spec.mode not in MODES:
        raise LoadRefused(f"{spec.feed}: unknown load mode {spec.mode!r}")
    if spec.mode == "optimize" and spec.merge_policy not in POLICIES:
        raise LoadRefused(f"{spec.feed}: mode 'optimize' needs a known merge policy")
    if spec.mode in ("drop", "delete") and not spec.key_cols:
        raise LoadRefused(f"{spec.feed}: mode {spec.mode!r} needs key columns")


def _gate(report: DataFrame, gates: str, what: str, allow_empty: bool = True) -> int:
    """Count failing rows in one pass; raise when gates are enforced and something fails."""
    if gates == "off":
        return 0
    counts = report.agg(F.count(F.when(~F.coalesce(F.col("is_ok"), F.lit(False)), 1)),
                        F.count(F.lit(1))).first()
    failing, total = counts[0], counts[1]
    empty = not allow_empty and total == 0
    if gates == "enforce" and (failing or empty):
        raise LoadRefused(f"{what}: {failing} failing rows" + (" (empty report)" if empty else ""))
    return failing


def merged_state(spec: FeedSpec, rows: DataFrame) -> DataFrame:
    """A target as read: merged by its policy when it compacts, else as stored."""
    return spec.policy()(rows) if spec.mode == "optimize" else rows


def read_target(store: TableStore, spec: FeedSpec) -> DataFrame:
    return merged_state(spec, store.read(spec.target))


def rows_of_load(spec: FeedSpec, rows: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """One load's rows as the merged target shows them.

    ``rows`` are the target's stored rows.  Only keys that the load brought can
    show its rows, so no others are merged.
    """
    this_load = F.col("insert_time") == ntz_literal(load_ts)
    if spec.mode == "optimize":
        keys = list(spec.key_cols)
        brought = rows.filter(this_load).select(*keys).distinct()
        rows = merged_state(spec, rows.join(brought, keys, "left_semi") if keys else rows)
    return rows.filter(this_load)


def compact_target(store: TableStore, spec: FeedSpec) -> None:
    """Fold the stored rows of a merging target, to which loads only add.

    Reads give the same as before.  Collapsing targets stay as they are: a row
    whose counterpart hasn't come may still meet it in a later load.  Run it
    while the feed doesn't load.
    """
    if spec.merge_policy in ("replacing", "summing", "aggregating"):
        store.replace(spec.target, read_target(store, spec))


def staged_batches(store: TableStore, feed: str) -> list[int]:
    """Batch ids of a feed in staging."""
    rows = store.read(STAGING).filter(F.col("wf_name") == F.lit(feed))
    return sorted(r[0] for r in rows.select("wf_id").distinct().collect())


def staged_writes(store: TableStore, feed: str) -> list[str]:
    """The writes that brought a feed's staged rows, from the catalog."""
    return sorted({p[ARRIVAL] for p in store.partitions(STAGING, wf_name=feed)})


def take_batches(store: TableStore, feed: str, batches: list[int], arrivals: list[str], label: str,
                  refused: DataFrame | None = None) -> None:
    """Take a feed's batches, as some writes brought them, out of staging.

    Their partitions leave the catalog.  Rows of other batches, and ``refused``
    ones, are staged anew before, by a write named ``label``: repeating a stopped
    call doesn't repeat it.
    """
    if not any(a.startswith(label) for a in staged_writes(store, feed)):
        rest = store.read(STAGING, arrivals).filter(
            (F.col("wf_name") == F.lit(feed)) & ~F.col("wf_id").isin(*batches))
        rest = rest if refused is None else rest.unionByName(refused.select(*rest.columns))
        if not rest.isEmpty():
            store.append(STAGING, rest, label)
    store.drop_partitions(STAGING, [{"wf_name": feed, ARRIVAL: a} for a in arrivals])


def own_audits(feed: str, *load_ts: dt.datetime) -> Column:
    """Which ledger rows audit a feed's loads of these times."""
    return ((F.col("type") == F.lit(AUDITED)) & (F.col("wf_name") == F.lit(feed))
            & F.col("insert_time").isin(*map(ntz_literal, load_ts)))


def _note(store: TableStore, records: list[LoadRecord], finished: bool) -> None:
    store.insert_rows(LOADS, [(r.feed, r.load_ts, r.batches, r.arrivals, r.location, finished)
                              for r in records], LOADS_DDL)


def _unfinished(store: TableStore, feed: str) -> list[LoadRecord]:
    """The feed's loads that began but never finished, in order: several after a stopped replay."""
    rows = store.read(LOADS).filter(F.col("feed") == F.lit(feed)).groupBy("load_ts").agg(
        F.bool_or("finished").alias("over"), F.count_if(~F.col("finished")).alias("begun"),
        F.count_if("finished").alias("ended"), F.max_by(
            F.struct("batches", "arrivals", "location"), ~F.col("finished")).alias("r"))
    return [LoadRecord(feed, r["load_ts"], r["r"]["batches"], r["r"]["arrivals"], r["r"]["location"])
            for r in rows.filter(F.col("begun") > F.col("ended")).orderBy("load_ts").collect()]


def load_feed(store: TableStore, spec: FeedSpec, load_ts: dt.datetime, gates: str = "enforce",
              elapsed: str = "0", batches: list[int] | None = None,
              staging: DataFrame | None = None,
              consume: Callable[[str, list[int]], None] | None = None,
              lock: threading.Lock | None = None) -> LoadResult:
    """Load one feed by its spec: check, create, write, audit, consume, summarise.

    ``gates`` is 'enforce' (a failing input or output check stops the load
    before the target changes), 'report' (checks run and are counted only) or
    'off'.  The spec's own check flags switch each gate off.  If an earlier load
    of the feed was stopped, it is completed first, under its own load time; what
    else is staged then loads under ``load_ts``.  ``staging`` and ``consume``
    replace the store's staging table and partition drop, for loaders whose
    staging is an append-only log.  ``lock`` serialises the writes to shared
    tables when feeds load concurrently.
    """
    if gates not in GATE_MODES:
        raise ValueError(f"gates must be one of {GATE_MODES}")
    _check_spec(spec)
    lock = lock or threading.Lock()
    source = _Source(staging, consume)
    with lock:
        store.create(LOADS, LOADS_DDL)
        stopped = _unfinished(store, spec.feed)
    if stopped:
        done = (_load_steps(store, spec, stopped, gates, elapsed, lock)[-1] if len(stopped) > 1 else
                _load(store, spec, stopped[0], gates, elapsed, source, lock, resumed=True))
        left = source.pending(store, spec.feed, batches)
        if not spec.consume or not left.batches:
            return done
    record = source.pending(store, spec.feed, batches)
    record.load_ts = load_ts
    return _load(store, spec, record, gates, elapsed, source, lock, resumed=False)


@dataclass
class _Source:
    """Where a feed's staged rows come from, and how they are taken away."""

    staging: DataFrame | None
    consume: Callable[[str, list[int]], None] | None

    def pending(self, store: TableStore, feed: str, batches: list[int] | None) -> LoadRecord:
        """The staged batches of a feed, or those of ``batches``, as they are now."""
        if self.staging is not None:
            found = batches if batches is not None else [
                r[0] for r in self.staging.filter(F.col("wf_name") == F.lit(feed))
                .select("wf_id").distinct().collect()]
            return LoadRecord(feed, dt.datetime.min, sorted(found), None)
        arrivals = staged_writes(store, feed)
        found = [b for b in staged_batches(store, feed) if batches is None or b in batches]
        return LoadRecord(feed, dt.datetime.min, found, arrivals)

    def rows(self, store: TableStore, record: LoadRecord) -> DataFrame:
        """The record's rows: later arrivals of the same batches are not among them."""
        staging = self.staging if self.staging is not None else store.read(
            STAGING, record.arrivals)
        return staging.filter((F.col("wf_name") == F.lit(record.feed))
                              & F.col("wf_id").isin(*record.batches))

    def remove(self, store: TableStore, record: LoadRecord, refused: DataFrame | None) -> None:
        """Take the record's rows away, except for refused ones."""
        if self.consume is not None:
            self.consume(record.feed, record.batches)
        else:
            take_batches(store, record.feed, record.batches, record.arrivals,
                          f"kept{record.load_ts:%Y%m%d%H%M%S%f}-", refused)


def staged_key(spec: FeedSpec) -> Column:
    """The slice key of a staged row: an envelope column or a field of its payload."""
    key, types = spec.key_cols[0], dict(spec.fields)
    return json_field(parse_doc("wf_data"), key, types[key]) if key in types else F.col(key)


def _load(store: TableStore, spec: FeedSpec, record: LoadRecord, gates: str, elapsed: str,
          source: _Source, lock: threading.Lock, resumed: bool) -> LoadResult:
    """Carry a recorded load through; every step is left out or repeated safely if ``resumed``."""
    feed, target, load_ts = spec.feed, spec.target, record.load_ts
    ledger = store.read(LEDGER)
    this_load = F.col("insert_time") == ntz_literal(load_ts)
    versioned, replaces = spec.mode == "truncate", spec.mode in ("drop", "delete")
    store.create(target, spec.schema_ddl(),
                 partition_by=() if versioned else spec.key_cols[:1] if spec.mode == "drop" else BY_WRITE)
    input_failures, output_ok, rejected, merged = None, None, 0, None
    audited = resumed and not ledger.filter(own_audits(feed, load_ts)).isEmpty()
    written = audited or resumed and (
        store.location(target).endswith(record.location.split(":")[-1]) if versioned
        else not replaces and not store.read(target).filter(this_load).isEmpty())
    feed_rows = accepted = source.rows(store, record)
    if spec.mode == "drop":
        # Rows that belong to no slice can't replace one: they stay in staging.
        accepted, refused = reject_empty_keys(feed_rows, staged_key(spec))
        rejected = refused.count()
    if not written:
        if spec.check_in:
            staging = source.staging if source.staging is not None else store.read(STAGING)
            declared = staging.filter(F.col("wf_name") == F.lit(CONTROL_FEED))
            report = reconcile.check_input(feed_rows.unionByName(declared), ledger, feed)
            input_failures = _gate(report, gates, f"{feed}: input check")
        incoming = unpack_payload(accepted, feed, spec.fields, load_ts)
        if versioned:
            record.location = store.stage(target, incoming)
            loaded = store.read_staged(target, record.location)
        else:
            loaded = incoming = store.checkpoint(incoming, feed)
        if spec.mode == "optimize":
            loaded = merged = store.checkpoint(
                rows_of_load(spec, store.read(target).unionByName(incoming), load_ts), feed)
        if spec.check_out:
            output_ok = _output_gate(loaded, ledger, feed, load_ts, gates)
        with lock:
            _note(store, [record], finished=False)
        if versioned:
            store.publish(target, record.location)
        elif spec.mode == "drop":
            store.replace_partitions(target, incoming)
        elif spec.mode == "delete":
            store.replace_keys(target, incoming, spec.key_cols, f"load{load_ts:%Y%m%d%H%M%S%f}-")
        else:
            store.append(target, incoming)

    if merged is None:
        merged = rows_of_load(spec, store.read(target), load_ts)
    with lock:
        if not audited:
            store.append(LEDGER, ledger_ops.audit_rows(
                merged.select(*spec.columns), feed, load_ts, elapsed, spec.columns))
        if spec.consume and record.batches:
            source.remove(store, record, refused if rejected else None)
        _note(store, [record], finished=True)
    return LoadResult(store, spec, load_ts, record.batches, input_failures=input_failures,
                      output_ok=output_ok, rejected=rejected)


def _load_steps(store: TableStore, spec: FeedSpec, steps: list[LoadRecord], gates: str,
                elapsed: str = "0", lock: threading.Lock | None = None) -> list[LoadResult]:
    """Carry out delete-and-insert loads that follow one another, in one pass over their rows.

    A slice that several steps bring stands as the last of them leaves it, so only
    those rows are written.  Every step is checked and audited on its own, under its
    own load time.  Enforced checks stop before the first step that fails them.
    Repeating a stopped call completes it.
    """
    feed, target, lock = spec.feed, spec.target, lock or threading.Lock()
    store.create(target, spec.schema_ddl(), partition_by=BY_WRITE)
    ledger, staging = store.read(LEDGER), store.read(STAGING)
    times = store.spark.createDataFrame([(b, s.load_ts) for s in steps for b in s.batches],
                                        "wf_id bigint, insert_time timestamp_ntz")
    rows = store.read(STAGING, {a for s in steps for a in s.arrivals}).filter(
        F.col("wf_name") == F.lit(feed)).join(F.broadcast(times), "wf_id")
    incoming = store.checkpoint(unpack_payload(rows, feed, spec.fields, also=["insert_time"]), feed)

    failures, outputs, refused = {}, {}, None
    if spec.check_in and gates != "off":
        declared = staging.filter(F.col("wf_name") == F.lit(CONTROL_FEED))
        report = reconcile.check_input(rows.select(*declared.columns).unionByName(declared), ledger, feed)
        failures = dict(report.join(F.broadcast(times), "wf_id").groupBy("insert_time").agg(
            F.count_if(~F.coalesce("is_ok", F.lit(False)))).collect())
    if spec.check_out and gates != "off":
        outputs = {r["insert_time"]: r["is_ok"]
                   for r in ledger_ops.check_outputs(incoming, ledger, feed).collect()}
    if gates == "enforce":
        bad = [i for i, s in enumerate(steps) if failures.get(s.load_ts) or not outputs.get(s.load_ts, True)]
        if bad:
            refused, steps = steps[bad[0]], steps[:bad[0]]
            incoming = incoming.filter(F.col("insert_time") < ntz_literal(refused.load_ts))

    if steps:
        first, last = steps[0].load_ts, steps[-1].load_ts
        begun = {r.load_ts for r in _unfinished(store, feed)}
        with lock:
            if new := [s for s in steps if s.load_ts not in begun]:
                _note(store, new, finished=False)
        newest = incoming.groupBy(*spec.key_cols).agg(F.max("insert_time").alias("_newest"))
        standing = incoming.join(newest, [*[incoming[k] == newest[k] for k in spec.key_cols],
                                          incoming["insert_time"] < newest["_newest"]], "left_anti")
        store.replace_keys(target, standing, spec.key_cols, f"load{first:%Y%m%d%H%M%S%f}-")
        with lock:
            if ledger.filter(own_audits(feed, first, last)).isEmpty():
                store.append(LEDGER, ledger_ops.audit_rows(
                    incoming.select(*spec.columns), feed, None, elapsed, spec.columns))
            if spec.consume:
                take_batches(store, feed, [b for s in steps for b in s.batches],
                              sorted({a for s in steps for a in s.arrivals}), f"kept{first:%Y%m%d%H%M%S%f}-")
            _note(store, steps, finished=True)
    if refused:
        raise LoadRefused(f"{feed}: batches {refused.batches} fail the input or output check")
    return [LoadResult(store, spec, s.load_ts, s.batches,
                       input_failures=failures.get(s.load_ts, 0) if spec.check_in else None,
                       output_ok=outputs.get(s.load_ts, True) if spec.check_out and gates != "off" else None)
            for s in steps]


def _output_gate(state: DataFrame, ledger: DataFrame, feed: str, load_ts, gates: str):
    if gates == "off":
        return None
    report = ledger_ops.check_output(state, ledger, feed, load_ts)
    rows = report.collect()
    ok = all(r["is_ok"] for r in rows)
    if gates == "enforce" and not ok:
        raise LoadRefused(f"{feed}: output check failed: {rows}")
    return ok


def register_manifests(store: TableStore, load_ts: dt.datetime, gates: str = "enforce",
                       elapsed: str = "0") -> int:
    """Register staged manifests in the ledger, audit them, check the newest batch, consume.

    The control rows become declared ledger rows stamped ``load_ts``; like
    any load they are audited (one audited row per batch and seal key).  The
    newest registered batch must have as many declared rows as its batch
    manifest counts.  Returns the number of batches registered.
    """
    parts, batches = store.partitions(STAGING, wf_name=CONTROL_FEED), staged_batches(store, CONTROL_FEED)
    if not batches:
        return 0
    control = control_rows(store.read(STAGING, {p[ARRIVAL] for p in parts}))
    new_rows = store.checkpoint(ledger_ops.manifest_ledger_rows(control, load_ts), "manifests")
    store.append(LEDGER, new_rows)
    merged = ledger_ops.merge_ledger(store.read(LEDGER))
    newest = batches[-1]
    registered = merged.filter((F.col("type") == F.lit(DECLARED))
                               & (F.col("wf_id") == F.lit(newest))
                               & (F.col("insert_time") == ntz_literal(load_ts)))
    report = registered.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("wf_name") == F.lit(CONTROL_FEED), F.col("cnt"))).alias("declared"))
    report = report.select((F.col("rows") == F.col("declared")).alias("is_ok"))
    _gate(report, gates, "manifest registration")
    store.append(LEDGER, ledger_ops.audit_rows(new_rows, CONTROL_FEED, load_ts, elapsed,
                                               ledger_ops.LEDGER_COLUMNS))
    store.drop_partitions(STAGING, parts)
    return len(batches)


def run_exchange(store: TableStore, specs: dict[str, FeedSpec], spec_table: DataFrame,
                 load_ts: dt.datetime, gates: str = "enforce",
                 on_spec_problem: str = "stop", parallelism: int = 4) -> DataFrame:
    """The whole import: batch check, manifest registration, routing, then every feed.

    Before any write, specs are validated: with ``on_spec_problem='stop'``
    a routed feed with a problem stops the run, with ``'skip'`` only that
    feed is refused.  When staging has no control rows (a resumed run), the
    batch check is skipped and declarations come from the ledger.  A batch with
    no manifest in either place is held: it stays in staging, and the rest of
    its feeds loads.  Up to ``parallelism``
    feeds load at a time.  Returns one report row per staged data feed.
    """
    spark = store.spark
    staging = store.read(STAGING)
    routes = {r["wf_name"]: (r["routed"], r["mode"])
              for r in reconcile.route_feeds(staging, spec_table).collect()}
    problems: dict[str, list[str]] = {}
    for r in _spec_problem_rows(spec_table):
        problems.setdefault(r[0], []).append(r[1])
    bad_routed = [f for f, (routed, _) in routes.items() if routed and f in problems]
    if bad_routed and on_spec_problem == "stop":
        return _report(spark, [(f, routed, mode, "stopped: spec problems in "
                                + ",".join(sorted(bad_routed)), 0, None, None)
                               for f, (routed, mode) in sorted(routes.items())])

    resume = reconcile.resume_state(staging, store.read(LEDGER)).collect()
    held = {r["wf_id"] for r in resume if r["action"] == "hold"}
    if any(r["has_control"] for r in resume):
        _gate(reconcile.check_batches(staging), gates, "batch check", allow_empty=False)
        register_manifests(store, load_ts, gates)

    lock = threading.Lock()
    waiting = {feed: sorted(set(found) - held) for feed, found in store.read(STAGING).groupBy(
        "wf_name").agg(F.collect_set("wf_id")).collect()}

    def one(feed_name: str, routed: bool, mode: str | None):
        if not routed:
            return (feed_name, False, None, "unrouted", 0, None, None)
        if feed_name in problems:
            return (feed_name, True, mode, f"refused: {','.join(problems[feed_name])} "
                    f"(mode {mode!r})", 0, None, None)
        ready = waiting.get(feed_name)
        if not ready:
            return (feed_name, True, mode, "held: batches without manifests", 0, None, None)
        try:
            result = load_feed(store, specs[feed_name], load_ts, gates, batches=ready, lock=lock)
        except LoadRefused as err:
            return (feed_name, True, mode, f"refused: {err}", 0, None, None)
        loaded = result.audit.agg(F.sum("cnt")).first()[0] or 0
        return (feed_name, True, mode, "loaded", int(loaded), result.input_failures,
                result.output_ok)

    # Feeds load into different targets, so they run concurrently; only the
    # shared ledger and staging writes take the lock.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(one, name, routed, mode)
                   for name, (routed, mode) in sorted(routes.items())]
        rows = [f.result() for f in futures]
    return _report(spark, rows)


def _spec_problem_rows(spec_table: DataFrame):
    from feedload.plans.feeds import spec_problems
    return [(r["feed"], r["problem"]) for r in spec_problems(spec_table).collect()]


def _report(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        rows, "wf_name string, routed boolean, mode string, status string, loaded_rows bigint, "
              "input_failures bigint, output_ok boolean")


def replay_batches(store: TableStore, spec: FeedSpec, first_load_ts: dt.datetime,
                   step: dt.timedelta = dt.timedelta(seconds=1), gates: str = "off",
                   stop_after: int | None = None) -> list[LoadResult]:
    """Load a feed's staged batches one at a time, in batch order, as a restartable sequence.

    A batch already audited in the ledger is not loaded again (only
    consumed), so after a stop the sequence resumes at the first batch not
    yet audited.  Load times are ``first_load_ts``, then one ``step`` later
    per batch, always later than the ledger's newest load.  Steps that delete and
    insert slices are carried out in one pass, with the result of single loads.
    """
    _check_spec(spec)
    store.create(LOADS, LOADS_DDL)
    results = []
    if spec.mode == "delete" and (stopped := _unfinished(store, spec.feed)):
        results = _load_steps(store, spec, stopped, gates)
    audited = {r[0] for r in store.read(LEDGER)
               .filter((F.col("type") == F.lit(AUDITED)) & (F.col("wf_name") == F.lit(spec.feed)))
               .select("wf_id").distinct().collect()}
    staged = staged_batches(store, spec.feed)
    if spec.consume and (done := [b for b in staged if b in audited]):
        take_batches(store, spec.feed, done, staged_writes(store, spec.feed),
                      f"left{first_load_ts:%Y%m%d%H%M%S%f}-")
    left, arrivals = [b for b in staged if b not in audited], staged_writes(store, spec.feed)
    if stop_after is not None:
        left = left[:max(0, stop_after - len(results))]
    start = max([first_load_ts, *[r.load_ts + step for r in results]])
    steps = [LoadRecord(spec.feed, start + i * step, [b], arrivals) for i, b in enumerate(left)]
    if spec.mode == "delete":
        return results + (_load_steps(store, spec, steps, gates) if steps else [])
    return [load_feed(store, spec, s.load_ts, gates, batches=s.batches) for s in steps]


__all__ = ["LoadRefused", "LoadResult", "open_store", "load_feed", "register_manifests",
           "run_exchange", "replay_batches", "merged_state", "read_target", "compact_target"]

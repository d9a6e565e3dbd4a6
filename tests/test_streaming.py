"""Streaming ingestion: arrival in several files, restarts, and loading complete batches only."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

import scenario
from compare import spark_rows
from feedload.operators import reconcile
from feedload.operators.envelope import data_rows
from feedload.plans.loader import LEDGER
from feedload.sources.store import TableStore
from feedload.sources.tables import ddl
from feedload.streaming.ingest import CONSUMED, SliceMonitor, StagingLog, StreamLoader


def arrivals(env):
    """Three arrival files: batch 11 and part of batch 12, the rest of 12, then batch 14."""
    first = (F.col("wf_id") == 11) | ((F.col("wf_id") == 12) & (F.col("wf_name") == "sensors")
                                      & F.col("wf_data").rlike('"num":10[35],'))
    second = (F.col("wf_id") == 12) & ~first
    third = F.col("wf_id") == 14
    return [env.filter(cond) for cond in (first, second, third)]


def drop_file(df, inbox: str, name: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    df.toPandas().to_parquet(f"{inbox}/{name}.parquet", index=False)


def test_monitor_survives_restart_without_double_counting(spark):
    env = scenario.sealed(spark)
    root = tempfile.mkdtemp(prefix="monitor-", dir="/tmp")
    inbox = f"{root}/inbox"
    parts = arrivals(env)
    drop_file(parts[0], inbox, "a")
    first = SliceMonitor(spark, inbox, root, scenario.empty_ledger(spark), 1)
    early = first.run()
    assert not all(r["is_ok"] for r in early.collect())  # batch 12 is partly there

    drop_file(parts[1], inbox, "b")
    drop_file(parts[2], inbox, "c")
    # A new monitor on the same folders is a restart: it resumes from the checkpoints.
    restarted = SliceMonitor(spark, inbox, root, scenario.empty_ledger(spark), 1)
    final = restarted.run()
    assert final.agg(F.sum("wf_cnt")).first()[0] == data_rows(env).count()
    assert spark_rows(final) == spark_rows(reconcile.check_input(env))
    assert all(r["is_ok"] for r in final.collect())


def test_small_files_that_wait_together_share_a_micro_batch(spark):
    env = scenario.sealed(spark)
    root = tempfile.mkdtemp(prefix="monitor-", dir="/tmp")
    for name, part in zip("abc", arrivals(env), strict=True):
        drop_file(part, f"{root}/inbox", name)
    monitor = SliceMonitor(spark, f"{root}/inbox", root, scenario.empty_ledger(spark))
    assert spark_rows(monitor.run()) == spark_rows(reconcile.check_input(env))
    commits = os.listdir(f"{root}/_checkpoints/slice_counts/commits")
    assert [c for c in commits if not c.startswith(".")] == ["0"]


def test_loader_loads_complete_batches_once(spark):
    env = scenario.sealed(spark)
    root = tempfile.mkdtemp(prefix="streamload-", dir="/tmp")
    inbox = f"{root}/inbox"
    parts = arrivals(env)
    store = TableStore(spark, root)
    store.create(LEDGER, ddl("ledger"))
    spec = scenario.specs(spark)["sensors"]

    drop_file(parts[0], inbox, "a")
    loader = StreamLoader(StagingLog(spark, inbox, root, 1), store, spec)
    loader.run(scenario.LOAD_TS)
    loaded = sorted(r[0] for r in store.read(CONSUMED).select("wf_id").collect())
    assert loaded == [11]

    drop_file(parts[1], inbox, "b")
    drop_file(parts[2], inbox, "c")
    restarted = StreamLoader(StagingLog(spark, inbox, root, 1), store, spec)
    restarted.run(scenario.LOAD_TS.replace(hour=14))
    consumed = Counter(r[0] for r in store.read(CONSUMED).select("wf_id").collect())
    assert consumed == {11: 1, 12: 1, 14: 1}
    audits = Counter(r["wf_id"] for r in store.read(LEDGER).filter(
        (F.col("type") == "CH_IN") & (F.col("wf_name") == "sensors")).collect())
    assert audits == {11: 1, 12: 1, 14: 1}
    merged = spec.policy()(store.read(spec.target))
    assert merged.count() == 11
    assert restarted.staging().filter(F.col("wf_name") == "sensors").count() == 0


def test_a_slice_that_arrives_after_its_batch_was_loaded_loads_too(spark):
    env = scenario.sealed(spark)
    own = env.filter((F.col("wf_name") == "sensors") & (F.col("wf_id") == 11))
    parts = [scenario.seal_batches(own.withColumn("wf_key", F.lit(key)).filter(rows), scenario.SEAL_TS)
             for key, rows in (("2031-05-02", F.col("wf_data").rlike('10[012]"')),
                               ("2031-05-09", F.col("wf_data").rlike('10[345]"')))]
    root = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    store = TableStore(spark, root)
    store.create(LEDGER, ddl("ledger"))
    spec = scenario.specs(spark)["sensors"]
    for hour, (name, part) in enumerate(zip("ab", parts, strict=True), 14):
        drop_file(part, f"{root}/inbox", name)
        StreamLoader(StagingLog(spark, f"{root}/inbox", root, 1), store, spec).run(
            scenario.LOAD_TS.replace(hour=hour))
    assert sorted(r["num"] for r in store.read(spec.target).collect()) == list(range(100, 106))

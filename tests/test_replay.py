"""Replaying staged batches in order: newer slices replace older ones, and a stop changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import scenario
from feedload.operators.envelope import pack_envelope, seal_batches
from feedload.plans.loader import (LEDGER, LoadRefused, load_feed, open_store, register_manifests,
                                   replay_batches, staged_batches)

# Made up for the test.  Batch, slice, number: batch 3 brings slice a again, batch 5 slice b.
ROWS = [(1, "a", 1), (1, "a", 2), (2, "b", 3), (3, "a", 4), (3, "c", 5), (5, "b", 6), (6, "d", 7)]
STANDING = {("a", 4, 3), ("b", 6, 5), ("c", 5, 3), ("d", 7, 6)}


def staged(spark):
    data = spark.createDataFrame(ROWS, "batch bigint, slice string, num int").withColumn(
        "label", F.col("slice"))
    env = seal_batches(pack_envelope(data, "tariffs", "batch", "slice", ["num", "label"]), scenario.SEAL_TS)
    store = open_store(spark, tempfile.mkdtemp(prefix="replay-", dir="/tmp"), env,
                       scenario.empty_ledger(spark))
    register_manifests(store, scenario.SEAL_TS)
    return store


def standing(store):
    return {(r["wf_key"], r["num"], r["wf_id"]) for r in store.read("tariff_list").collect()}


def audits(store):
    return Counter((r["wf_id"], r["wf_key"], r["cnt"], (r["insert_time"] - scenario.LOAD_TS).seconds)
                   for r in store.read(LEDGER).filter("type = 'CH_IN' and wf_name = 'tariffs'").collect())


AUDITS = Counter([(1, "a", 2, 0), (2, "b", 1, 1), (3, "a", 1, 2), (3, "c", 1, 2), (5, "b", 1, 3), (6, "d", 1, 4)])


def test_steps_share_their_writes_and_are_audited_one_by_one(spark):
    store, spec = staged(spark), scenario.specs(spark)["tariffs"]
    before = len(store.partitions(LEDGER))
    results = replay_batches(store, spec, scenario.LOAD_TS, gates="report")
    assert [(r.batches, r.input_failures, r.output_ok) for r in results] == [
        ([b], 0, True) for b in (1, 2, 3, 5, 6)]
    assert standing(store) == STANDING
    assert audits(store) == AUDITS
    assert results[2].audit.count() == 2
    assert staged_batches(store, "tariffs") == []
    assert len(store.partitions(LEDGER)) == before + 1


@pytest.mark.parametrize("then", ["replay", "load"])
def test_a_stop_before_the_audit_is_made_up_for(spark, monkeypatch, then):
    store, spec = staged(spark), scenario.specs(spark)["tariffs"]
    append = store.append
    with monkeypatch.context() as stop, pytest.raises(ConnectionError):
        def failing(table, *rest):
            if table == LEDGER:
                raise ConnectionError
            return append(table, *rest)
        stop.setattr(store, "append", failing)
        replay_batches(store, spec, scenario.LOAD_TS)
    later = scenario.LOAD_TS + dt.timedelta(hours=1)
    if then == "replay":
        replay_batches(store, spec, later)
    else:
        load_feed(store, spec, later, gates="off")
    assert standing(store) == STANDING
    assert audits(store) == AUDITS
    assert staged_batches(store, "tariffs") == []


def test_a_replay_in_portions_ends_the_same(spark):
    store, spec = staged(spark), scenario.specs(spark)["tariffs"]
    assert [r.batches for r in replay_batches(store, spec, scenario.LOAD_TS, stop_after=2)] == [[1], [2]]
    assert standing(store) == {("a", 1, 1), ("a", 2, 1), ("b", 3, 2)}
    replay_batches(store, spec, scenario.LOAD_TS + dt.timedelta(seconds=2))
    assert standing(store) == STANDING
    assert audits(store) == AUDITS


def test_enforced_checks_stop_before_the_first_incomplete_batch(spark):
    store, spec = staged(spark), scenario.specs(spark)["tariffs"]
    store.append("staging", store.read("staging").filter("wf_name = 'tariffs' and wf_id = 3"))
    with pytest.raises(LoadRefused, match="3"):
        replay_batches(store, spec, scenario.LOAD_TS, gates="enforce")
    assert standing(store) == {("a", 1, 1), ("a", 2, 1), ("b", 3, 2)}
    assert staged_batches(store, "tariffs") == [3, 5, 6]


def test_staging_has_one_partition_a_feed_and_keeps_batches_that_did_not_load(spark):
    store = open_store(spark, tempfile.mkdtemp(prefix="replay-", dir="/tmp"), scenario.sealed(spark),
                       scenario.empty_ledger(spark))
    assert len(store.partitions("staging")) == len(scenario.FEEDS) + 1
    load_feed(store, scenario.specs(spark)["sensors"], scenario.LOAD_TS, gates="off", batches=[11])
    assert staged_batches(store, "sensors") == [12, 14]
    left = store.read("staging").filter("wf_name = 'sensors'").count()
    assert left == scenario.rows_of("sensors") - scenario.rows_of("sensors", 11)

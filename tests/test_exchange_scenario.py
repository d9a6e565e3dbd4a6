"""The four-batch exchange: sealing, checks with injected faults, and one full import."""

from __future__ import annotations

import dataclasses
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import scenario
from feedload import CONTROL_FEED
from feedload.operators import checks, reconcile
from feedload.operators.envelope import control_rows, data_rows, with_manifest
from feedload.plans.loader import (LEDGER, STAGING, LoadRefused, load_feed, open_store,
                                   read_target, register_manifests, run_exchange)


@pytest.fixture(scope="module")
def env(spark):
    return scenario.sealed(spark).cache()


def test_sealed_envelope_counts(env):
    assert data_rows(env).count() == scenario.DATA_ROWS
    manifests = with_manifest(control_rows(env), "default", "m_wf_name")
    assert manifests.filter(F.col("m_wf_name") != CONTROL_FEED).count() == scenario.SLICES
    assert manifests.filter(F.col("m_wf_name") == CONTROL_FEED).count() == len(scenario.BATCHES)


def test_batch_check_passes(env):
    rows = {r["wf_id"]: r for r in reconcile.check_batches(env).collect()}
    assert set(rows) == set(scenario.BATCHES)
    for batch, row in rows.items():
        feeds = scenario.feeds_in(batch) + 1
        assert row["is_ok"] and row["wf_cnt"] == row["chk_cnt"] == feeds
        assert row["chk_row"] == feeds + sum(scenario.rows_of(f, batch) for f in scenario.FEEDS)


def test_input_check_passes(env):
    rows = reconcile.check_input(env).collect()
    assert {(r["wf_name"], r["wf_id"]): r["wf_cnt"] for r in rows if r["is_ok"]} == {
        (feed, batch): len(numbers) for feed, slices in scenario.FEEDS.items()
        for (batch, _), numbers in slices.items()}


def test_removed_row_fails_input_check_only(env):
    victim = F.col("wf_data") == '{"num":102,"label":"no. 102"}'
    damaged = env.filter(~((F.col("wf_name") == "sensors") & victim))
    assert all(r["is_ok"] for r in reconcile.check_batches(damaged).collect())
    bad = [r for r in reconcile.check_input(damaged).collect() if not r["is_ok"]]
    assert [(r["wf_id"], r["wf_name"], r["wf_cnt"], r["chk_cnt"]) for r in bad] == [
        (11, "sensors", 5, 6)]


def test_removed_feed_fails_batch_check(env):
    damaged = env.filter(~((F.col("wf_name") == "readings") & (F.col("wf_id") == 12)))
    verdicts = {r["wf_id"]: r["is_ok"] for r in reconcile.check_batches(damaged).collect()}
    assert verdicts == {11: True, 12: False, 14: True}
    slices = {(r["wf_id"], r["wf_name"]) for r in reconcile.check_input(damaged).collect()}
    assert (12, "readings") not in slices


def test_removed_manifest_row_gives_zero_declared(env):
    manifests = with_manifest(env, "default", "m_wf_name")
    damaged = manifests.filter(~((F.col("wf_name") == CONTROL_FEED) & (F.col("wf_id") == 14)
                                 & (F.col("m_wf_name") == "tariffs"))).drop("m_wf_name")
    assert all(r["is_ok"] for r in reconcile.check_batches(damaged).collect())
    bad = [r for r in reconcile.check_input(damaged).collect() if not r["is_ok"]]
    assert [(r["wf_id"], r["wf_name"], r["chk_cnt"]) for r in bad] == [(14, "tariffs", 0)]


def test_no_control_rows_gives_empty_batch_report(env):
    report = reconcile.check_batches(data_rows(env))
    assert report.count() == 0
    with pytest.raises(checks.CheckFailed):
        checks.require_ok(report, allow_empty=False)


def test_doubled_batch_manifest_fails(env):
    manifests = with_manifest(env, "default", "m_wf_name")
    batch_row = manifests.filter((F.col("wf_name") == CONTROL_FEED) & (F.col("wf_id") == 11)
                                 & (F.col("m_wf_name") == CONTROL_FEED)).drop("m_wf_name")
    rows = {r["wf_id"]: r for r in reconcile.check_batches(env.unionByName(batch_row)).collect()}
    assert rows[11]["wf_cnt"] == 8 and not rows[11]["is_ok"]


def test_two_slices_of_one_feed(spark, env):
    extra = env.filter((F.col("wf_name") == "sensors") & (F.col("wf_id") == 14)).withColumn(
        "wf_key", F.lit("2031-04-11"))
    extra_sealed = env.unionByName(extra)
    # The batch manifest of batch 14 now declares one manifest row more.
    fixed = (extra_sealed.filter(~((F.col("wf_name") == CONTROL_FEED) & (F.col("wf_id") == 14)))
             .unionByName(scenario.seal_batches(
                 data_rows(extra_sealed).filter(F.col("wf_id") == 14), scenario.SEAL_TS)
                 .filter(F.col("wf_name") == CONTROL_FEED)))
    by_feed = {r["wf_id"]: r["is_ok"] for r in reconcile.check_batches(fixed).collect()}
    by_slice = {r["wf_id"]: r["is_ok"] for r in reconcile.check_batches(fixed, "slice").collect()}
    assert by_feed[14] is False and by_slice[14] is True


def _store(spark, env):
    return open_store(spark, tempfile.mkdtemp(prefix="scenario-", dir="/tmp"), env,
                      scenario.empty_ledger(spark))


LOADED = {"sensors": "loaded", "readings": "loaded", "tariffs": "loaded", "remarks": "unrouted"}


def run(spark, store):
    report = run_exchange(store, scenario.specs(spark), scenario.spec_table(spark),
                          scenario.LOAD_TS, gates="enforce")
    return {r["wf_name"]: r["status"] for r in report.collect()}


def assert_imported(spark, store):
    """Every feed is loaded once, audited per slice and gone from staging."""
    newest = {}
    for (batch, _), numbers in sorted(scenario.FEEDS["sensors"].items()):
        newest.update(dict.fromkeys(numbers, batch))
    stored = read_target(store, scenario.specs(spark)["sensors"]).select("num", "wf_id").collect()
    assert sorted(map(tuple, stored)) == sorted(newest.items())
    assert store.read("reading_log").count() == scenario.rows_of("readings")
    assert store.read("tariff_list").count() == scenario.rows_of("tariffs")
    counts = Counter((r["type"], r["wf_name"]) for r in store.read(LEDGER).collect())
    assert sum(n for (kind, _), n in counts.items() if kind == "GP_OUT") == (
        scenario.SLICES + len(scenario.BATCHES))
    for feed in ("sensors", "readings", "tariffs"):
        assert counts["CH_IN", feed] == len(scenario.FEEDS[feed])
    assert {r[0] for r in store.read(STAGING).select("wf_name").collect()} == {"remarks"}


def test_full_import_with_enforced_gates(spark, env):
    store = _store(spark, env)
    assert run(spark, store) == LOADED
    assert_imported(spark, store)


def test_reloads_are_idempotent(spark, env):
    store = _store(spark, env)
    assert register_manifests(store, scenario.LOAD_TS) == len(scenario.BATCHES)
    specs = scenario.specs(spark)
    for feed in ("sensors", "readings", "tariffs"):
        spec = dataclasses.replace(specs[feed], consume=False)
        load_feed(store, spec, scenario.LOAD_TS, gates="enforce")
        first = sorted(read_target(store, spec).collect())
        load_feed(store, spec, scenario.LOAD_TS, gates="enforce")
        assert sorted(read_target(store, spec).collect()) == first


class Stopped(Exception):
    """Stands for a run that ends midway."""


@pytest.mark.parametrize(("mode", "step"), [
    *((mode, step) for mode in (None, "truncate", "drop", "delete", "optimize")
      for step in ("audit", "consume")), (None, "commit"), ("optimize", "commit")])
def test_a_stopped_load_is_completed_by_the_next(spark, env, monkeypatch, mode, step):
    spec = dataclasses.replace(
        scenario.specs(spark)["sensors"], mode=mode,
        key_cols=("wf_key",) if mode in ("drop", "delete") else ("num",))
    results = []
    for stop in (False, True):
        store = _store(spark, env)
        register_manifests(store, scenario.LOAD_TS)
        if stop:
            with monkeypatch.context() as patch:
                if step == "audit":
                    patch.setattr("feedload.operators.ledger.audit_rows", _stop)
                elif step == "commit":
                    patch.setattr(store, "append", _some_files(store, spec.target))
                else:
                    patch.setattr(store, "drop_partitions", _half(store.drop_partitions))
                with pytest.raises(Stopped):
                    load_feed(store, spec, scenario.LOAD_TS, gates="off")
        load_feed(store, spec, scenario.LOAD_TS.replace(hour=9) if stop else scenario.LOAD_TS,
                  gates="off")
        own = F.col("wf_name") == "sensors"
        results.append([Counter(store.read(t).drop("insert_time").collect()) for t in (
            spec.target,)] + [store.read(LEDGER).filter(own & (F.col("type") == "CH_IN")).count(),
                              store.read(STAGING).filter(own).count()])
    assert results[0] == results[1]


def _stop(*_args, **_options):
    raise Stopped


def _some_files(store, target):
    """Stops when some of a write's files are in the table's folder, but not yet the write."""
    append = store.append

    def some(table, rows, label=""):
        if table != target:
            return append(table, rows, label)
        rows.limit(3).write.parquet(f"{store.location(table)}/_arrival=stopped")
        raise Stopped
    return some


def _half(drop):
    def half(table, specs):
        drop(table, specs[:1])
        raise Stopped
    return half


def test_a_refused_append_leaves_no_row_and_is_refused_again(spark):
    data = scenario.data_envelope(spark)
    double = data.filter((F.col("wf_name") == "sensors") & (F.col("wf_id") == 14)).limit(1)
    store = _store(spark, scenario.seal_batches(data.unionByName(double), scenario.SEAL_TS))
    register_manifests(store, scenario.LOAD_TS)
    spec = dataclasses.replace(scenario.specs(spark)["sensors"], mode=None)
    for _ in range(2):
        with pytest.raises(LoadRefused, match="output check failed"):
            load_feed(store, spec, scenario.LOAD_TS, gates="enforce")
        assert store.read(spec.target).count() == 0


def test_a_batch_sent_again_after_its_load_shows_only_its_new_rows(spark, env):
    store = _store(spark, env)
    again = env.filter((F.col("wf_name") == "tariffs") & (F.col("wf_id") == 14)).limit(1)
    assert run(spark, store) == LOADED
    store.append(STAGING, again)
    assert store.read(STAGING).filter(F.col("wf_name") == "tariffs").count() == 1


def test_rows_without_a_slice_stay_in_staging(spark, env):
    lost = env.filter((F.col("wf_name") == "readings") & (F.col("wf_id") == 12))
    store = _store(spark, env.unionByName(lost.withColumn("wf_key", F.lit(""))))
    for hour in (7, 8):  # the second load finds nothing else
        result = load_feed(store, scenario.specs(spark)["readings"],
                           scenario.LOAD_TS.replace(hour=hour), gates="off")
        left = store.read(STAGING).filter(F.col("wf_name") == "readings")
        assert result.rejected == left.filter(F.col("wf_key") == "").count() == left.count() == 3
        assert store.read("reading_log").count() == scenario.rows_of("readings")


def test_unknown_mode_is_refused_before_any_write(spark, env):
    store = _store(spark, env)
    spec = dataclasses.replace(scenario.specs(spark)["tariffs"], mode="merge")
    with pytest.raises(LoadRefused, match="unknown load mode"):
        load_feed(store, spec, scenario.LOAD_TS)
    assert not store.exists("tariff_list")
    assert store.read(STAGING).count() == env.count()


def test_import_resumes_after_a_stop_following_registration(spark, env):
    store = _store(spark, env)
    # The first run stopped right after registering (and consuming) the manifests.
    assert register_manifests(store, scenario.LOAD_TS) == len(scenario.BATCHES)
    assert store.read(STAGING).filter(F.col("wf_name") == CONTROL_FEED).count() == 0
    resumed = reconcile.resume_state(store.read(STAGING), store.read(LEDGER)).collect()
    assert {r["action"] for r in resumed} == {"resume"}
    assert run(spark, store) == LOADED
    assert_imported(spark, store)


def test_only_batches_without_any_manifest_are_held(spark, env):
    store = _store(spark, env.filter((F.col("wf_name") != CONTROL_FEED) | (F.col("wf_id") != 14)))
    assert run(spark, store) == LOADED
    left = store.read(STAGING).filter(F.col("wf_name") != "remarks")
    assert {(r["wf_name"], r["wf_id"]) for r in left.collect()} == {("sensors", 14), ("tariffs", 14)}


def test_batch_ids_start_at_one_on_an_empty_ledger(spark):
    from feedload.operators.envelope import next_batch_id, renumber_batches
    assert next_batch_id(scenario.empty_ledger(spark)) == 1
    rows = spark.createDataFrame([(7, "a"), (3, "b"), (7, "c")], "wf_id bigint, v string")
    got = sorted(tuple(r) for r in renumber_batches(rows, 1).select("v", "wf_id").collect())
    assert got == [("a", 2), ("b", 1), ("c", 2)]


def test_output_check_sums_declared_counts_over_slices(spark):
    from feedload.operators.ledger import check_output
    stamp = scenario.LOAD_TS
    merged = spark.createDataFrame(
        [(stamp, 1, "k1", 9), (stamp, 2, "k1", 9), (stamp, 3, "k2", 9), (stamp, 4, "k1", 8)],
        "insert_time timestamp_ntz, id bigint, wf_key string, wf_id bigint")
    # Made-up ledger declarations: two slices of batch 9, one declared twice alike.
    ledger = spark.createDataFrame([
        (stamp, "GP_OUT", "f", 2, 0, '{"wf_key":"k1"}', "s", 9),
        (stamp, "GP_OUT", "f", 2, 0, '{"wf_key":"k1"}', "s", 9),
        (stamp, "GP_OUT", "f", 1, 0, '{"wf_key":"k2"}', "s", 9),
        (stamp, "GP_OUT", "g", 5, 0, '{"wf_key":"k2"}', "s", 9)], scenario.ddl("ledger"))
    row = check_output(merged, ledger, "f", stamp).first()
    assert (row["wf_id"], row["key_cnt"], row["row_cnt"], row["chk_cnt"], row["is_ok"]) == \
        (9, 2, 3, 3, True)

"""Reports: distinct counts, statements, as-of joins, trees and changes against plain counts."""

from __future__ import annotations

import datetime as dt
import glob
import random

from pyspark.sql import functions as F

from feedload.operators.as_of import join_as_of
from feedload.operators.changes import changed_rows
from feedload.operators.distinct_counts import daily_states, estimate, rolling_states
from feedload.operators.hierarchy import tree_of
from feedload.operators.reconcile import check_batches
from feedload.operators.unpack import unpack_payload
from feedload.plans import report_jobs
from feedload.plans.context import AUDIT_FIELDS, POSTINGS_FEED, POSTINGS_FIELDS, table


def test_rolling_estimates_are_near_exact_counts(spark):
    rng, start = random.Random(6), dt.date(2031, 1, 1)
    events = [(start + dt.timedelta(days=d), rng.randrange(40_000) if d % 3 else None)
              for d in (0, 1, 2, 5, 30, 31, 90) for _ in range(6000 if d != 2 else 3)] * 2
    rows = spark.createDataFrame(events, "at date, who long")
    states = daily_states(rows, F.col("at"), {"who": F.col("who")})
    got = {r["day"]: r["n"] for r in rolling_states(states, 30, ["who"]).select(
        "day", estimate(F.col("who")).alias("n")).collect()}
    assert set(got) == {day for day, _ in events}
    for day, estimated in got.items():
        exact = len({who for at, who in events if who is not None and 0 <= (day - at).days < 30})
        assert abs(estimated - exact) <= .03 * exact, (day, estimated, exact)
    assert got[start] == 0


def test_active_actors_are_near_exact_counts(spark, odd):
    events = unpack_payload(table(spark, odd, "exchange"), "audit_trail", AUDIT_FIELDS).select(
        F.to_date("at").alias("day"), "actor_id", "object").collect()
    rows = report_jobs.active_actors(spark, odd).collect()
    assert {r["day"] for r in rows} == {e["day"] for e in events} - {dt.date(1970, 1, 1)}
    for row in rows:
        window = [e for e in events if 0 <= (row["day"] - e["day"]).days < 30]
        today = [e for e in window if e["day"] == row["day"]]
        assert row["events"] == len(today)
        for name, exact in (("actors_1d", {e["actor_id"] for e in today} - {0}),
                            ("actors_30d", {e["actor_id"] for e in window} - {0}),
                            ("objects_30d", {e["object"] for e in window} - {""})):
            assert abs(row[name] - len(exact)) <= .05 * len(exact), (name, row)


def test_statement_lines_are_sorted_within_and_across_files(spark, tiny, monkeypatch, tmp_path):
    monkeypatch.setattr(report_jobs, "new_run_dir", lambda *_: str(tmp_path / "run"))
    rows = report_jobs.account_statements(spark, tiny).collect()
    lines = [line for file in sorted(glob.glob(f"{tmp_path}/run/lines/part-*"))
             for line in open(file, encoding="utf-8").read().splitlines()]
    order = sorted(rows, key=lambda r: (r["account_id"], r["currency"].encode(), r["month"]))
    assert lines == [r["line"] for r in order]


def test_as_of_join_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(9)
    events = [(i, rng.choice(["a"] * 8 + ["b", None]), rng.choice([None, 50, *range(100)]))
              for i in range(600)]
    values = [(rng.choice(["a", "a", "b", None]), rng.randrange(5, 100), rng.randrange(3)) for _ in range(90)]
    got = join_as_of(spark.createDataFrame(events, "id int, code string, at int"),
                     spark.createDataFrame(values, "code string, since int, n int"),
                     "code", "at", ["since", "n"]).collect()
    assert len(got) == len(events)
    for row in got:
        fit = [v[1:] for v in values if None not in (row["code"], row["at"])
               and v[0] == row["code"] and v[1] <= row["at"]]
        assert row["value"] == (max(fit) if fit else None), row


def test_trees_may_be_deep_and_hold_circles(spark):
    chain = [(i, i - 1) for i in range(1, 41)]
    odd_ones = [(50, 51), (51, 52), (52, 50), (53, 52), (54, 53), (60, 60), (70, None), (71, 2)]
    nodes = spark.createDataFrame(chain + odd_ones, "id long, boss long")
    tree = {r["id"]: r for r in tree_of(nodes, "id", "boss").collect()}
    assert len(tree) == len(chain + odd_ones)
    assert tree[40]["path"] == list(range(1, 41)) and tree[40]["level"] == 40
    assert (tree[1]["root_id"], tree[1]["nodes_below"], tree[2]["nodes_below"]) == (1, 40, 39)
    assert tree[71]["path"] == [1, 2, 71] and tree[70]["path"] == [70]
    assert all(tree[i]["path"] is None and tree[i]["nodes_below"] is None for i in (50, 51, 52, 53, 54, 60))
    assert tree_of(nodes.filter("false"), "id", "boss").count() == 0


def test_changes_are_told_by_field_and_sent_as_a_sealed_batch(spark, odd, monkeypatch, tmp_path):
    old = spark.createDataFrame([(1, "a", None), (2, "b", ""), (3, "c", "x")], "id int, p string, q string")
    new = spark.createDataFrame([(1, "a", None), (2, "B", None), (3, "c", "x"), (4, None, None)],
                                "id int, p string, q string")
    rows = {r["id"]: (r["change"], r["changed_fields"])
            for r in changed_rows(old, new, "id", ["p", "q"]).collect()}
    assert rows == {2: ("changed", ["p", "q"]), 4: ("new", [])}
    assert changed_rows(new, new, "id", ["p", "q"]).count() == 0

    paths = iter(range(9))
    monkeypatch.setattr(report_jobs, "new_run_dir", lambda *_: str(tmp_path / f"run{next(paths)}"))
    changes = report_jobs.posting_changes(spark, odd)
    sent = spark.read.parquet(f"{tmp_path}/run0/batch")
    assert sent.select("wf_id").distinct().count() == 1
    assert check_batches(sent, unit="slice").filter("is_ok").count() == 1
    assert unpack_payload(sent, POSTINGS_FEED, POSTINGS_FIELDS).count() == changes.count()

"""Importing all feeds from CSV files that arrive in any split, with stops and restarts."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import scenario
from compare import spark_rows
from feedload.plans.feeds import FeedSpec
from feedload.sources.files import csv_sink
from feedload.sources.store import TableStore
from feedload.streaming.file_import import AUDITS, FileImport


def files(spark):
    """Batches 11 and 12 over two files, batch 14, then one slice of batch 11 again with other rows."""
    env = scenario.sealed(spark)
    early = (F.col("wf_id") == 11) | (F.col("wf_data").rlike("1") & (F.col("wf_id") == 12))
    again = env.filter((F.col("wf_id") == 11) & (F.col("wf_name") == "tariffs")).select(
        "wf_id", "wf_name", "wf_key", F.regexp_replace("wf_data", "[0-9]", "7").alias("wf_data"))
    return [env.filter(early), env.filter((F.col("wf_id") < 14) & ~early), env.filter("wf_id = 14"), again]


# Stays in staging, so every later run loads it again.
REMARKS = FeedSpec("remarks", "remark_list", "truncate", fields=(("num", "int"),), consume=False)


def importer(spark, root: str) -> FileImport:
    store = TableStore(spark, root, "files_" + root.rsplit("-", 1)[1].replace("_", "x").lower())
    return FileImport(store, [*scenario.specs(spark).values(), REMARKS], f"{root}/inbox/*")


@pytest.fixture(scope="module")
def at_once(spark):
    root = tempfile.mkdtemp(prefix="import-", dir="/tmp")
    for number, file in enumerate(files(spark)):
        csv_sink(file, f"{root}/inbox/{number}", single_file=True)
    job = importer(spark, root)
    job.trigger()
    job.load()
    return job


def test_restarts_between_files_change_nothing(spark, at_once):
    root = tempfile.mkdtemp(prefix="import-", dir="/tmp")
    for number, file in enumerate(files(spark)):
        csv_sink(file, f"{root}/inbox/{number}", single_file=True)
        job = importer(spark, root)
        job.trigger()
        job.load()
    assert spark_rows(job.rows()) == spark_rows(at_once.rows())
    audits = job.store.read(AUDITS).groupBy("wf_name", "wf_id", "wf_key", "run").count()
    assert audits.filter("count > 1").isEmpty()
    assert audits.count() == at_once.store.read(AUDITS).count() > 0


def test_slices_that_come_again_or_stay_staged_replace_the_old_rows(at_once):
    rows = Counter((r["feed"], *r["values"]) for r in at_once.rows().collect())
    tariffs = {r: n for r, n in rows.items() if r[0] == "tariffs"}
    assert tariffs == {("tariffs", "7", "no. 7"): 1, ("tariffs", "20", "no. 20"): 1,
                       ("tariffs", "21", "no. 21"): 1}
    assert sum(n for r, n in rows.items() if r[0] == "sensors") == 11
    assert sum(n for r, n in rows.items() if r[0] == "remarks") == 3
    audits = Counter(r["wf_name"] for r in at_once.store.read(AUDITS).collect())
    assert audits == {"sensors": 3, "readings": 2, "tariffs": 3, "remarks": 3}


def test_a_stop_before_the_audit_loses_and_doubles_nothing(spark, at_once, monkeypatch):
    root = tempfile.mkdtemp(prefix="import-", dir="/tmp")
    for number, file in enumerate(files(spark)):
        csv_sink(file, f"{root}/inbox/{number}", single_file=True)
    job = importer(spark, root)
    job.trigger()
    with monkeypatch.context() as stop, pytest.raises(ConnectionError):
        stop.setattr(job, "_audit", lambda loaded: (_ for _ in ()).throw(ConnectionError))
        job.load()
    assert job.store.read(AUDITS).isEmpty()
    resumed = importer(spark, root)
    resumed.trigger()
    resumed.load()
    assert spark_rows(resumed.rows()) == spark_rows(at_once.rows())
    count = lambda j: Counter(r["wf_name"] for r in j.store.read(AUDITS).collect())
    assert count(resumed) == count(at_once)


def test_slices_that_stay_staged_are_stored_for_the_newest_run_only(at_once):
    assert len(at_once.store.partitions("remark_list")) == 1
    audits = at_once.store.read(AUDITS).filter("wf_name = 'remarks'").collect()
    assert len({(r["run"], r["insert_time"]) for r in audits}) == 3
    assert {(r["wf_id"], r["wf_key"], r["cnt"]) for r in audits} == {(12, "2031-05-03", 3)}

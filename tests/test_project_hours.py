"""Live hours per project: totals after every file, slices that come again, and a stop midway."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

import scenario
from feedload.operators.envelope import pack_envelope, seal_batches
from feedload.plans.feeds import FeedSpec
from feedload.sources.files import csv_sink
from feedload.sources.store import TableStore
from feedload.streaming.file_import import FileImport
from feedload.streaming.project_hours import SUMS, ProjectHours

FIELDS = (("emp_id", "long"), ("work_date", "date"), ("project", "string"), ("minutes", "int"))
SHEETS = FeedSpec("timesheets", "sheets", "drop", key_cols=("wf_key",), fields=FIELDS)
MAY, JUNE = dt.date(2031, 5, 1), dt.date(2031, 6, 1)

# Made up for the test.  Per file: batch, slice, person, day, project, minutes; then the totals.
FILES = [
    ([(1, "a", 7, "2031-05-02", "dam", 60), (1, "a", 8, "2031-05-03", "dam", 30),
      (1, "b", 7, "2031-06-01", "dam", 10), (1, "b", 0, "2031-06-02", "weir", 5)],
     {("dam", MAY): (2, 2, 90), ("dam", JUNE): (1, 1, 10), ("weir", JUNE): (1, 0, 5)}),
    # Slice a comes again from another batch, without one person; b as it was.
    ([(2, "a", 7, "2031-05-02", "dam", 45), (2, "b", 7, "2031-06-01", "dam", 10),
      (2, "b", 0, "2031-06-02", "weir", 5)],
     {("dam", MAY): (1, 1, 45), ("dam", JUNE): (1, 1, 10), ("weir", JUNE): (1, 0, 5)}),
    # All rows of the weir are replaced; two batches bring slice c, and both stay.
    ([(3, "b", 9, "2031-06-03", "dam", 1), (3, "c", 9, "2031-06-04", "dam", 2),
      (4, "c", 9, "2031-06-04", "dam", 2)],
     {("dam", MAY): (1, 1, 45), ("dam", JUNE): (3, 1, 5)}),
]


def write_file(spark, path: str, rows: list[tuple]) -> None:
    sheets = spark.createDataFrame(
        rows, "batch bigint, slice string, emp_id bigint, work_date string, project string, minutes int")
    csv_sink(seal_batches(pack_envelope(sheets, SHEETS.feed, "batch", "slice", [f for f, _ in FIELDS]),
                          scenario.SEAL_TS), path, single_file=True)


def start(spark, root: str) -> tuple[FileImport, ProjectHours]:
    name = "hours_" + root.rsplit("-", 1)[1].replace("_", "x").lower()
    job = FileImport(TableStore(spark, root, name), [SHEETS], f"{root}/inbox/*")
    return job, ProjectHours(job, SHEETS.feed)


def totals(hours: ProjectHours) -> dict:
    return {(r["project"], r["month"]): (r["entries"], r["people"], r["minutes"])
            for r in hours.totals().collect()}


def test_totals_follow_every_file(spark):
    root = tempfile.mkdtemp(prefix="hours-", dir="/tmp")
    for number, (rows, want) in enumerate(FILES):
        write_file(spark, f"{root}/inbox/{number}", rows)
        job, hours = start(spark, root)  # as after a stop
        job.trigger()
        job.load()
        hours.update()
        hours.update()  # has nothing left to add
        assert totals(hours) == want


def test_files_that_arrive_together_give_the_same_totals(spark):
    root = tempfile.mkdtemp(prefix="hours-", dir="/tmp")
    job, hours = start(spark, root)
    assert totals(hours) == {}
    for number, (rows, _) in enumerate(FILES):
        write_file(spark, f"{root}/inbox/{number}", rows)
    job.trigger()
    job.load()
    hours.update()
    assert totals(hours) == FILES[-1][1]
    # However many files come, what they bring is stored together.
    assert [len(job.store.partitions(table)) for table in (SHEETS.target, SUMS)] == [1, 1]


def test_other_modes_are_refused(spark):
    root = tempfile.mkdtemp(prefix="hours-", dir="/tmp")
    added = FeedSpec("visits", "visit_list", "append", fields=FIELDS)
    job = FileImport(TableStore(spark, root), [added], f"{root}/inbox/*")
    with pytest.raises(ValueError, match="visits"):
        ProjectHours(job, "visits")

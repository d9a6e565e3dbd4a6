"""Live hours per project, from timesheets whose slices may come again.

Each run's rows are added up once, by slice, and the sums are stored with the
name of that run.  When a slice comes again its newer sums take the place
of the older ones, so totals never need the rows themselves again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.sources.store import BY_WRITE
from feedload.streaming.file_import import FileImport, stored_runs

SUMS = "project_hours_sums"
SUMS_DDL = ("wf_key string, project string, month date, emp_id bigint, "
            "entries bigint, minutes bigint, run string")


class ProjectHours:
    """Totals over the target of a timesheets feed that ``job`` imports slice by slice."""

    def __init__(self, job: FileImport, feed: str):
        spec = job.specs[feed]
        if spec.mode != "drop" or tuple(spec.key_cols) != ("wf_key",):
            raise ValueError(f"{feed}: only slices that are replaced by wf_key can be added up")
        self.store, self.target = job.store, spec.target
        self.store.create(SUMS, SUMS_DDL, partition_by=BY_WRITE)

    def update(self) -> None:
        """Add up the runs that have loaded since the last time; a stopped call is made up for."""
        if new := sorted(stored_runs(self.store, self.target) - stored_runs(self.store, SUMS)):
            rows = self.store.read(self.target).filter(F.col("run").isin(*new))
            month = F.trunc("work_date", "month").alias("month")
            self.store.append(SUMS, rows.groupBy("run", "wf_key", "project", month, "emp_id").agg(
                F.count("*").alias("entries"), F.sum("minutes").cast("bigint").alias("minutes")))

    def totals(self) -> DataFrame:
        """``project, month, entries, people, minutes`` over the rows now standing.

        Person 0 is an unreadable id and counts as nobody.
        """
        sums = self.store.read(SUMS)
        standing = sums.join(sums.groupBy("wf_key").agg(F.max("run").alias("run")), ["wf_key", "run"])
        return standing.groupBy("project", "month").agg(
            F.sum("entries").alias("entries"),
            F.count_distinct(F.when(F.col("emp_id") != 0, F.col("emp_id"))).alias("people"),
            F.sum("minutes").alias("minutes"))

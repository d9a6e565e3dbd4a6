"""Every job with DuckDB SQL gives the same rows as that SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from compare import diff, spark_rows, sql_rows
from feedload.plans.jobs import JOBS
from feedload.plans.oracle import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = spark_rows(JOBS[name](spark, folder))
    want = sql_rows(folder, ORACLE_SQL[name])
    assert got == want, diff(got, want)

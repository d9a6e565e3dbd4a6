"""People and department jobs on rows built here, against plain-Python expectations."""

from __future__ import annotations

import hashlib
import tempfile
from collections import Counter

import pytest

from compare import spark_rows
from feedload.plans import staff_jobs
from feedload.sources.tables import ddl

# Invented people: (id, first, second, team, salary, (gender, age) or None, dep_id).
STAFF = [
    (1, "Ana", "Reed", "Lakeside, North", 2000, ("F", "23"), 1),
    (2, "Ben", "Cole", "Harbor, South", 10000, ("M", "35"), 3),
    (3, "Cy", "Dunn", "Summit, East", 1000, ("M", "30"), 5),
    (4, "Dev", "Ellis", "Ridge, West", 50000, ("M", " 34"), 2),
    (5, "Eli", "Ford", "Old Mill,  North", 400, ("M", "61"), 3),
    (6, "Fay", "Gray", "Brook", None, ("f", "n/a"), None),
    (7, "Fay", "Gray", None, 3000, None, 2),
    (8, "Gus", "Hale", "Pier, Dock, Bay", 7000, (None, "44"), 40),
]
DEPARTMENTS = [(1, "One"), (2, "Two"), (3, "Three"), (4, "Four")]


def age_of(row):
    profile = row[5]
    if profile is None or profile[1] is None:
        return None
    text = profile[1].strip(" ")
    return int(text) if text.lstrip("+-").isdigit() else None


def gender_of(row):
    return None if row[5] is None else row[5][0]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="people-", dir="/tmp")
    spark.createDataFrame(STAFF, ddl("staff")).write.parquet(f"{path}/staff.parquet")
    spark.createDataFrame(DEPARTMENTS, ddl("departments")).write.parquet(
        f"{path}/departments.parquet")
    return path


def test_age_flag(spark, folder):
    want = Counter((r[0], age_of(r), bool(age_of(r) and age_of(r) > 30)) for r in STAFF)
    assert spark_rows(staff_jobs.staff_age_flag(spark, folder)) == want


def test_filter(spark, folder):
    keep = [r for r in STAFF if (age_of(r) or 0) > 30 or (r[3] is not None and "a" in r[3])]
    assert sorted(r[0] for r in staff_jobs.staff_filter(spark, folder).collect()) == \
        sorted(r[0] for r in keep)


def test_team_parts(spark, folder):
    def parts(team):
        if team is None:
            return None, None
        pieces = team.split(",")
        return pieces[0], pieces[1] if len(pieces) > 1 else None
    want = Counter((r[0], f"{r[1]} {r[2]}", *parts(r[3]), "staff") for r in STAFF)
    assert spark_rows(staff_jobs.staff_team_parts(spark, folder)) == want


def test_fill_nulls(spark, folder):
    rows = {r["id"]: r for r in staff_jobs.fill_staff_nulls(spark, folder).collect()}
    assert (rows[6]["salary"], rows[6]["dep_id"], rows[7]["team"]) == (0, 0, "")
    assert rows[7]["profile"] is None


def test_sample_is_the_md5_rule(spark, folder):
    def kept(i):
        return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) < 0.1 * 2 ** 32
    got = sorted(r[0] for r in staff_jobs.sample_staff(spark, folder).collect())
    assert got == [r[0] for r in STAFF if kept(r[0])]


def test_without_department(spark, folder):
    ids = {d[0] for d in DEPARTMENTS}
    want = sorted((r[0], r[6]) for r in STAFF if r[6] not in ids)
    got = sorted(tuple(r) for r in staff_jobs.staff_without_department(spark, folder).collect())
    assert got == want


def test_dedupe_by_gender(spark, folder):
    best = {}
    for r in sorted(STAFF):
        best.setdefault(gender_of(r), (gender_of(r), r[0], r[1], r[2]))
    assert spark_rows(staff_jobs.dedupe_staff_by_gender(spark, folder)) == Counter(best.values())


def test_union_by_name(spark, folder):
    first = {(r[0], r[1], r[2], r[6], bool(age_of(r) and age_of(r) > 30))
             for r in STAFF if r[6] is not None and r[6] <= 20}
    second = {(r[0], r[1], r[2], r[6], None) for r in STAFF if r[4] is not None and r[4] >= 5000}
    assert spark_rows(staff_jobs.staff_union_by_name(spark, folder)) == Counter(first | second)


def test_gender_stats_pivot_and_unpivot(spark, folder):
    stats = {}
    for r in STAFF:
        n, low = stats.get(gender_of(r), (0, None))
        age = age_of(r)
        stats[gender_of(r)] = (n + 1, low if age is None else age if low is None else min(low, age))
    assert spark_rows(staff_jobs.gender_age_stats(spark, folder)) == Counter(
        (g, n, low) for g, (n, low) in stats.items())
    cells = {}
    for r in STAFF:
        f, m = cells.get(r[6], (0, 0))
        cells[r[6]] = (f + (gender_of(r) == "F"), m + (gender_of(r) == "M"))
    assert spark_rows(staff_jobs.department_gender_pivot(spark, folder)) == Counter(
        (d, f, m) for d, (f, m) in cells.items())
    assert spark_rows(staff_jobs.department_gender_unpivot(spark, folder)) == Counter(
        [(d, "F", f) for d, (f, _) in cells.items()] + [(d, "M", m) for d, (_, m) in cells.items()])


def test_udf_and_row_map(spark, folder):
    def total(r):
        age = age_of(r)
        return None if r[4] is None or age is None else str(r[4] + age)
    assert spark_rows(staff_jobs.salary_plus_age_udf(spark, folder)) == Counter(
        (r[0], total(r)) for r in STAFF)
    assert spark_rows(staff_jobs.id_plus_salary_map(spark, folder)) == Counter(
        (r[0], None if r[4] is None else r[0] + r[4]) for r in STAFF)

"""Each data-quality check seen passing and failing, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedload.operators import checks


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(
        [(1, 10, "a"), (2, 20, "b"), (3, None, "b"), (None, 5, None)],
        "id bigint, v bigint, t string")


def test_check_columns(table):
    report = checks.check_columns(table, {
        "id": {"null_check": {"equal_to": 0}, "unique_check": {"equal_to": 0}},
        "t": {"distinct_check": {"leq_to": 1}},
        "v": {"min": {"geq_to": 5}, "max": {"less_than": 20, "tolerance": 0}},
    })
    got = {(r["column_name"], r["check_name"]): (r["result"], r["is_ok"]) for r in report.collect()}
    assert got == {("id", "null_check"): (1, False), ("id", "unique_check"): (0, True),
                   ("t", "distinct_check"): (2, False), ("v", "min"): (5, True),
                   ("v", "max"): (20, False)}
    with pytest.raises(checks.CheckFailed):
        checks.require_ok(report)


def test_check_columns_tolerance_and_null_result(spark):
    df = spark.createDataFrame([(100,), (None,)], "x bigint")
    report = checks.check_columns(df, {"x": {"max": {"equal_to": 99, "tolerance": 0.02}}})
    assert [r["is_ok"] for r in report.collect()] == [True]
    empty = spark.createDataFrame([], "x bigint")
    report = checks.check_columns(empty, {"x": {"max": {"equal_to": 0}}})
    assert [(r["result"], r["is_ok"]) for r in report.collect()] == [(None, False)]


def test_check_table_null_predicate_fails(table, spark):
    report = checks.check_table(table, {"positive": F.col("id") > 0, "small": F.col("v") < 100},
                                {"has_rows": F.count(F.lit(1)) > 0})
    got = {r["check_name"]: (r["failing"], r["is_ok"]) for r in report.collect()}
    assert got == {"positive": (1, False), "small": (1, False), "has_rows": (0, True)}
    empty = checks.check_table(spark.createDataFrame([], "id bigint"), {},
                               {"has_rows": F.count(F.lit(1)) > 0})
    assert [(r["failing"], r["is_ok"]) for r in empty.collect()] == [(1, False)]


def test_check_query(spark):
    good = spark.createDataFrame([(1, "x", True)], "a bigint, b string, c boolean")
    assert checks.check_query(good).first()["is_ok"] is True
    bad = spark.createDataFrame([(1, "", True)], "a bigint, b string, c boolean")
    assert checks.check_query(bad).first()["is_ok"] is False
    empty = spark.createDataFrame([], "a bigint")
    rows = checks.check_query(empty).collect()
    assert len(rows) == 1 and rows[0]["is_ok"] is False


def test_check_value_and_threshold(spark):
    df = spark.createDataFrame([(100, 101)], "v bigint, p bigint")
    row = df.select(checks.check_value(F.col("v"), F.col("p"), 0.01).alias("a"),
                    checks.check_value(F.col("v"), F.col("p")).alias("b"),
                    checks.check_threshold(F.col("v"), F.lit(50), F.lit(100)).alias("c"),
                    checks.check_threshold(F.lit(None).cast("double"), F.lit(0), F.lit(1))
                    .alias("d")).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == (True, False, True, False)


def test_check_interval(spark):
    day = dt.date(2024, 1, 10)
    rows = [(day, 10), (day, 5), (day - dt.timedelta(days=7), 10), (day - dt.timedelta(days=3), 99)]
    df = spark.createDataFrame(rows, "d date, n bigint")
    r = checks.check_interval(df, F.col("d"), F.sum("n"), 1.6).first()
    assert (r["ref_value"], r["cur_value"], r["ratio"], r["is_ok"]) == (10, 15, 1.5, True)
    r = checks.check_interval(df, F.col("d"), F.sum("n"), 1.4).first()
    assert r["is_ok"] is False
    r = checks.check_interval(df, F.col("d"), F.sum("n"), 0.4, formula="relative_diff").first()
    assert r["ratio"] == 0.5 and r["is_ok"] is False
    only_today = spark.createDataFrame([(day, 3)], "d date, n bigint")
    r = checks.check_interval(only_today, F.col("d"), F.sum("n"), 1.5).first()
    assert (r["ref_value"], r["ratio"], r["is_ok"]) == (0, None, True)


def test_branch_on_query_reads_conditions(spark):
    yes = spark.createDataFrame([("x",)], "a string")
    no = spark.createDataFrame([("y",)], "a string")
    for value, expected in [(True, "x"), (0, "y"), ("yes", "x"), ("No", "y"), (None, "y")]:
        cond = spark.createDataFrame([(value,)], "c string" if isinstance(value, str)
                                     else "c boolean" if isinstance(value, bool) else "c int")
        assert checks.branch_on_query(cond, yes, no).first()[0] == expected
    with pytest.raises(ValueError):
        checks.as_bool("maybe")


def test_check_ready(spark):
    df = spark.createDataFrame([("a", ""), ("b", "k")], "f string, k string")
    assert checks.check_ready(df, F.max(F.col("k") == ""), F.max(F.col("f") == "b")).first()[0] \
        == "failed"
    assert checks.check_ready(df, F.max(F.col("k") == "z"), F.max(F.col("f") == "b")).first()[0] \
        == "ready"
    assert checks.check_ready(df, F.max(F.col("k") == "z"), F.max(F.col("f") == "c")).first()[0] \
        == "waiting"
    assert checks.check_ready(df).first()[0] == "ready"
    assert checks.check_ready(spark.createDataFrame([], "f string")).first()[0] == "waiting"


def test_check_constraints(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, None), (2, None, "b"), (3, 1, "c")],
                               "k bigint, v bigint, t string")
    got = {(r["kind"], r["columns"]): r["violations"]
           for r in checks.check_constraints(df, ["t"], ["k", "v"]).collect()}
    assert got == {("not_null", "t"): 1, ("key_null", "k,v"): 1, ("key_duplicate", "k,v"): 1}


def test_run_sql_binds_parameters_and_tables(spark):
    lookup = spark.createDataFrame([(1, "one"), (2, "two")], "id bigint, name string")
    out = checks.run_sql(spark, [
        "CREATE OR REPLACE TEMPORARY VIEW picked AS SELECT * FROM lookup_ids WHERE id >= 1",
        "SELECT name FROM picked WHERE id = :wanted",
    ], {"wanted": 2}, {"lookup_ids": lookup})
    assert [r[0] for r in out.collect()] == ["two"]
    assert not spark.catalog.tableExists("lookup_ids")

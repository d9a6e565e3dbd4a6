"""Small operators on rows built here: load modes, dedupe, text and casting helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from feedload.functions.text import format_text, json_object, row_text, split_part
from feedload.operators.loads import (cast_like, load_append, load_compact, load_delete_insert,
                                      load_replace_partitions, load_rows, load_truncate)
from feedload.operators.merge import dedupe_by, merge_latest
from feedload.operators.relational import pivot_count, union_by_name, unpivot

SCHEMA = "id bigint, v string, wf_key string, wf_id bigint"


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame([(1, "a", "k1", 1), (2, "b", "k2", 1), (2, "b", "k2", 1),
                                  (3, "c", "", 1)], SCHEMA)


@pytest.fixture(scope="module")
def incoming(spark):
    return spark.createDataFrame([(2, "B", "k2", 2), (4, "d", "k3", 2), (5, "e", "", 2)], SCHEMA)


def rows(df):
    return sorted(spark_rows(df).elements(), key=str)


def test_load_modes(stored, incoming):
    assert len(rows(load_append(stored, incoming))) == 7
    assert rows(load_truncate(stored, incoming)) == rows(incoming)
    # Delete-and-insert: the empty key is an ordinary value, so k2 and '' are replaced.
    assert rows(load_delete_insert(stored, incoming)) == sorted(
        [(1, "a", "k1", 1), (2, "B", "k2", 2), (4, "d", "k3", 2), (5, "e", "", 2)], key=str)
    # Partition replacement rejects the empty key, so the stored '' slice stays.
    assert rows(load_replace_partitions(stored, incoming)) == sorted(
        [(1, "a", "k1", 1), (3, "c", "", 1), (2, "B", "k2", 2), (4, "d", "k3", 2)], key=str)
    latest = load_compact(stored, incoming, lambda df: merge_latest(df, ["id"], ["wf_id", "v"]))
    assert rows(latest) == sorted([(1, "a", "k1", 1), (2, "B", "k2", 2), (3, "c", "", 1),
                                   (4, "d", "k3", 2), (5, "e", "", 2)], key=str)


def test_modes_are_idempotent(stored, incoming):
    for mode in ("truncate", "delete", "drop"):
        once = load_rows(mode, stored, incoming)
        assert rows(load_rows(mode, once, incoming)) == rows(once), mode


def test_unknown_mode_fails(stored, incoming):
    with pytest.raises(ValueError, match="unknown load mode"):
        load_rows("merge", stored, incoming)
    with pytest.raises(ValueError, match="merge policy"):
        load_rows("optimize", stored, incoming)


def test_dedupe_by_keeps_smallest(stored):
    assert rows(dedupe_by(stored, ["wf_key"], ["id", "v"])) == sorted(
        [(1, "a", "k1", 1), (2, "b", "k2", 1), (3, "c", "", 1)], key=str)


def test_text_helpers(spark):
    df = spark.createDataFrame([("a-b-c", 5, "x")], "s string, n int, t string")
    row = df.select(split_part("s", "-", 1).alias("p1"), split_part("s", "-", 9).alias("p9"),
                    format_text("%d:%s", F.col("n"), F.col("t")).alias("f"),
                    json_object(("n", F.col("n")), ("t", F.col("t")),
                                ("z", F.lit(None).cast("string"))).alias("j"),
                    row_text(df).alias("r"), cast_like(F.col("n"), df, "t").alias("c")).first()
    assert tuple(row) == ("b", None, "5:x", '{"n":5,"t":"x"}', "a-b-c5x", "5")


def test_union_pivot_unpivot(spark):
    a = spark.createDataFrame([(1, "x", True)], "id int, v string, flag boolean")
    b = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "v string, id int")
    assert sorted(map(tuple, union_by_name(a, b).select("id", "v", "flag").collect()),
                  key=str) == sorted([(1, "x", True), (1, "x", None), (2, "y", None)], key=str)
    assert union_by_name(a, b, dedupe=False).count() == 4
    people = spark.createDataFrame([(1, "F"), (1, "M"), (2, "f"), (None, "M")], "d int, g string")
    wide = pivot_count(people, "d", "g", ["F", "M"])
    assert sorted(map(tuple, wide.collect()), key=str) == sorted(
        [(1, 1, 1), (2, 0, 0), (None, 0, 1)], key=str)
    long = unpivot(wide, ["d"], ["F", "M"], "g", "n")
    assert long.count() == 6 and long.filter(F.col("n") == 0).count() == 3


def test_relational_helpers(spark):
    from feedload.operators.relational import (cross_join_series, left_join_defaults,
                                               map_rows, sample_rows)
    people = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id bigint, salary int")
    assert map_rows(people, lambda b: b.assign(total=b["id"] + b["salary"].fillna(0))[
        ["id", "total"]], "id bigint, total double").count() == 3
    assert cross_join_series(people, 4).count() == 12
    extra = spark.createDataFrame([(1, "x", 5, True)], "id bigint, t string, n int, b boolean")
    joined = {r["id"]: tuple(r) for r in left_join_defaults(people, extra, ["id"]).collect()}
    assert joined[2] == (2, 20, "", 0, False)
    assert sample_rows(people, 1.0).count() == 3
    keyed = sample_rows(people, 0.5, key="id")
    assert spark_rows(keyed) == spark_rows(sample_rows(people.repartition(3), 0.5, key="id"))

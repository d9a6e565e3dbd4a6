"""The table store's crash-safe writes, and CSV and partitioned-folder round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from feedload.sources.files import csv_scan, csv_sink, partition_scan, partitioned_sink
from feedload.sources.store import BY_WRITE, TableStore


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def test_replace_publishes_a_new_version_and_keeps_the_old(spark):
    store = new_store(spark)
    store.create("t", "id bigint, v string")
    store.append("t", spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"))
    before = store.spark.sql(f"DESCRIBE EXTENDED {store.name('t')}").filter(
        F.col("col_name") == "Location").first()[1]
    # The new state is computed from the table itself.
    store.replace("t", store.read("t").withColumn("v", F.upper("v")))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "A"), (2, "B")]
    assert os.path.isdir(before.replace("file:", ""))  # the old version is still on storage


def test_staged_version_is_invisible_until_published(spark):
    store = new_store(spark)
    store.create("t", "id bigint")
    store.append("t", spark.createDataFrame([(1,)], "id bigint"))
    location = store.stage("t", spark.createDataFrame([(7,)], "id bigint"))
    assert [r[0] for r in store.read("t").collect()] == [1]
    store.publish("t", location)
    assert [r[0] for r in store.read("t").collect()] == [7]


def test_delete_where_keeps_null_predicates_and_insert_rows(spark):
    store = new_store(spark)
    store.create("d", "id bigint, name string", comments={"id": "department id"})
    store.append("d", spark.createDataFrame([(1, "a"), (31, "b"), (None, "c")],
                                            "id bigint, name string"))
    for _ in range(2):
        store.delete_where("d", F.col("id") > 30)
        store.insert_rows("d", [(40, "Reserve 40")])
    assert sorted(spark_rows(store.read("d")).elements(), key=str) == sorted(
        [(1, "a"), (None, "c"), (40, "Reserve 40")], key=str)


def test_partitions_replace_and_drop(spark):
    store = new_store(spark)
    store.create("p", "v bigint, k string", partition_by=["k"])
    store.append("p", spark.createDataFrame([(1, "x"), (2, "y"), (3, "y")], "v bigint, k string"))
    store.replace_partitions("p", spark.createDataFrame([(9, "y")], "v bigint, k string"))
    assert sorted(tuple(r) for r in store.read("p").collect()) == [(1, "x"), (9, "y")]
    assert sorted(p["k"] for p in store.partitions("p")) == ["x", "y"]
    store.drop_partitions("p", [{"k": "x"}, {"k": "missing"}])
    assert sorted(tuple(r) for r in store.read("p").collect()) == [(9, "y")]


def test_csv_round_trip_keeps_awkward_values(spark):
    # Values made up to stress quoting: commas, quotes, newlines, spaces, empty and NULL.
    rows = [("a,b", ' "q" ', dt.date(2024, 1, 2), 0.1 + 0.2, dt.datetime(2024, 1, 2, 3, 4, 5)),
            ("", None, None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            ("\0", "\0\0", None, None, None),
            ("line\nbreak", "  lead", dt.date(1970, 1, 1), -1e-300, dt.datetime(1970, 1, 1)),
            ("", None, None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456))]
    schema = "a string, b string, c date, d double, insert_time timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/out"
    csv_sink(df, path)
    assert spark_rows(csv_scan(spark, path, schema)) == spark_rows(df)


def test_partitioned_folder_keeps_text_keys(spark):
    df = spark.createDataFrame([(1, "f", "2024-01-01", "{}"), (2, "g", "2024-01", "{}"),
                                (2, "g", "2024-01", "{}")],
                               "wf_id bigint, wf_name string, wf_key string, wf_data string")
    path = tempfile.mkdtemp(prefix="parts-", dir="/tmp") + "/out"
    partitioned_sink(df, path, ["wf_name"])
    whole = partition_scan(spark, path, "wf_id bigint, wf_name string, wf_key string, "
                                        "wf_data string")
    assert spark_rows(whole.select(*df.columns)) == spark_rows(df)
    leaf = partition_scan(spark, path, "wf_id bigint, wf_key string, wf_data string", wf_name="g")
    assert leaf.columns == ["wf_id", "wf_key", "wf_data"] and leaf.count() == 2


def test_replacing_keys_leaves_untouched_writes_alone(spark):
    store, schema = new_store(spark), "k string, v bigint"
    rows = lambda *pairs: spark.createDataFrame(list(pairs), schema)
    store.create("w", schema, partition_by=BY_WRITE)
    kept = store.append("w", rows(("a", 1), ("b", 2)))
    store.append("w", rows(("c", 3), ("d", 4), (None, 5)))
    for _ in range(2):  # repeating a replacement changes nothing
        store.replace_keys("w", rows(("c", 30), ("c", 31), ("e", 6)), ["k"], "load1-")
        assert sorted(spark_rows(store.read("w")).elements(), key=str) == sorted(
            [("a", 1), ("b", 2), ("c", 30), ("c", 31), ("d", 4), ("e", 6), (None, 5)], key=str)
        names = [p["_arrival"] for p in store.partitions("w")]
        assert kept in names and len(names) == 2
    store.replace_keys("w", rows(("f", 7)), ["k"], "load2-")
    assert kept in [p["_arrival"] for p in store.partitions("w")] and store.read("w").count() == 8

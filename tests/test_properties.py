"""Properties: unpacking inverts packing, and merges and loads are idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import spark_rows
from feedload.operators.envelope import build_manifest, pack_envelope, seal_batches
from feedload.operators.merge import merge_collapse, merge_latest, merge_sum
from feedload.operators.reconcile import check_input, check_input_lengths
from feedload.operators.unpack import unpack_payload

FIELDS = [("n", "long"), ("i", "int"), ("s", "string"), ("d", "date"), ("t", "timestamp")]
SCHEMA = "b bigint, k string, n bigint, i int, s string, d date, t timestamp_ntz"

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
rows = st.lists(st.tuples(
    st.integers(1, 3),
    st.sampled_from(["2024-01-01", "2024-01-02", ""]),
    st.integers(-2 ** 63, 2 ** 63 - 1),
    st.integers(-2 ** 31, 2 ** 31 - 1),
    texts,
    st.dates(dt.date(1900, 1, 1), dt.date(2200, 12, 31)),
    st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2200, 1, 1)).map(
        lambda x: x.replace(microsecond=0))), min_size=1, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows)
def test_unpack_inverts_pack(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    env = pack_envelope(df, "f", "b", "k", [n for n, _ in FIELDS])
    back = unpack_payload(env, "f", FIELDS, distinct=False).select(
        "wf_id", "wf_key", *[n for n, _ in FIELDS])
    assert spark_rows(back) == spark_rows(df)
    sealed = seal_batches(env, dt.datetime(2024, 1, 3, 4, 5, 6))
    assert all(r["is_ok"] for r in check_input(sealed).collect())
    assert all(r["is_ok"] for r in check_input_lengths(sealed).collect())
    assert build_manifest(sealed).count() == df.select("b", "k").distinct().count()


merge_rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(-2, 2),
                                st.sampled_from([1, -1]), st.one_of(st.none(), texts)),
                      min_size=1, max_size=30)


@SETTINGS
@given(data=merge_rows)
def test_merges_are_idempotent(spark, data):
    df = spark.createDataFrame(data, "k bigint, v bigint, x bigint, s int, t string")
    once = merge_latest(df, ["k"], ["v", "x", "t"])
    assert spark_rows(merge_latest(once, ["k"], ["v", "x", "t"])) == spark_rows(once)
    sums = merge_sum(df.select("k", "x"), ["k"], ["x"])
    assert spark_rows(merge_sum(sums, ["k"], ["x"])) == spark_rows(sums)
    collapsed = merge_collapse(df.select("k", "v", "x", "s"), ["k"], "s", ["v", "x"])
    again = merge_collapse(collapsed, ["k"], "s", ["v", "x"])
    assert spark_rows(again) == spark_rows(collapsed)

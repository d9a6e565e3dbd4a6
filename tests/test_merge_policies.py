"""Merge policies against brute-force Python versions, on random rows with a hot key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedload.operators.merge import (merge_aggregates, merge_collapse, merge_latest, merge_sum,
                                      merge_versioned_collapse)


def random_rows(seed: int, n: int = 600):
    """Rows (key, version, value, sign, text); key 0 holds about a third of them."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = 0 if rnd.random() < 0.33 else rnd.randint(1, 40)
        rows.append((key, rnd.randint(1, 4), rnd.randint(-3, 3), rnd.choice([1, -1, 1, 0]),
                     rnd.choice(["a", "b", None, "B", "b "])))
    return rows


SCHEMA = "k bigint, v bigint, x bigint, s int, t string"


@pytest.fixture(scope="module", params=[1, 2, 3])
def rows(request):
    return random_rows(request.param)


def order_key(values):
    """Python ordering with NULL lowest, as the merge policies compare."""
    return tuple((0, "") if v is None else (1, v) for v in values)


def test_merge_latest(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in merge_latest(df, ["k"], ["v", "x", "t", "s"]).collect())
    best = {}
    for r in rows:
        if r[0] not in best or order_key((r[1], r[2], r[4], r[3])) > order_key(
                (best[r[0]][1], best[r[0]][2], best[r[0]][4], best[r[0]][3])):
            best[r[0]] = r
    assert got == sorted(best.values())


def test_merge_sum(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).select("k", "v", "x")
    got = sorted(tuple(r) for r in merge_sum(df, ["k"], ["v", "x"]).collect())
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        sums[r[0]][0] += r[1]
        sums[r[0]][1] += r[2]
    want = sorted((k, a, b) for k, (a, b) in sums.items() if not (a == 0 and b == 0))
    assert got == want


def test_merge_aggregates(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).select("k", "v", "x")
    got = sorted(tuple(r) for r in merge_aggregates(df, ["k"], {"v": "sum", "x": "min"})
                 .collect())
    acc = {}
    for r in rows:
        s, m = acc.get(r[0], (0, None))
        acc[r[0]] = (s + r[1], r[2] if m is None else min(m, r[2]))
    assert got == sorted((k, s, m) for k, (s, m) in acc.items())


def test_merge_collapse(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).select("k", "v", "x", "s")
    got = sorted(tuple(r) for r in merge_collapse(df, ["k"], "s", ["v", "x"])
                 .select("k", "v", "x").collect())
    groups = defaultdict(list)
    for r in rows:
        if r[3] in (1, -1):
            groups[r[0]].append((r[1], r[2], r[3]))
    want = []
    for k, items in groups.items():
        items.sort()
        p = sum(1 for i in items if i[2] == 1)
        m = len(items) - p
        if p > m or (p == m and items[-1][2] == 1):
            last = max(i for i in items if i[2] == 1)
            want.append((k, last[0], last[1]))
    assert got == sorted(want)


def test_merge_versioned_collapse(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).select("k", "v", "s", "x")
    got = Counter(tuple(r) for r in merge_versioned_collapse(
        df, ["k"], "s", "v", ["x"]).select("k", "v", "x").collect())
    groups = defaultdict(list)
    for r in rows:
        if r[3] in (1, -1):
            groups[(r[0], r[1])].append((r[2], r[3]))
    want = Counter()
    for (k, v), items in groups.items():
        p = sum(1 for i in items if i[1] == 1)
        m = len(items) - p
        if p > m:
            plus = sorted(x for x, s in items if s == 1)
            for x in plus[len(plus) - (p - m):]:
                want[(k, v, x)] += 1
    assert got == want


def test_count_before_is_exact_for_a_hot_group(spark):
    from feedload.operators.merge import count_before
    # Group 0 holds most distinct values, so it spans several range partitions.
    rows = [(0, v, 1 + v % 3) for v in range(1500)] + [(g, v, 2) for g in range(1, 30)
                                                       for v in range(5)]
    values = spark.createDataFrame(rows, "g bigint, v bigint, n bigint")
    got = {(r["g"], r["v"]): r["_before"]
           for r in count_before(values, ["g"], ["v"], "n").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        total = 0
        for _, v, n in sorted((r for r in rows if r[0] == g), key=lambda r: -r[1]):
            want[(g, v)] = total
            total += n
    assert got == want
    assert values.repartitionByRange(8, "g", F.col("v").desc()).where("g = 0").select(
        F.spark_partition_id()).distinct().count() > 1

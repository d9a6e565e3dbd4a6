"""Targets that merge on read: loads only add rows, in any split, and compaction changes no read."""

from __future__ import annotations

import json
import random
import tempfile
from collections import Counter

import pytest

import scenario
from feedload.plans.feeds import FeedSpec
from feedload.plans.loader import compact_target, load_feed, open_store, read_target

FIELDS = (("item", "long"), ("amount", "long"), ("sign", "int"), ("edition", "long"))
POLICIES = {"replacing": {"version_col": "wf_id"}, "summing": {}, "aggregating": {},
            "collapsing": {"sign_col": "sign"},
            "versioned_collapsing": {"sign_col": "sign", "version_col": "edition"}}


def envelope(spark):
    """Made-up stock rows in two batches; many cancel rows come a batch before their row."""
    rnd = random.Random(5)
    rows = []
    for batch in (1, 2):
        for _ in range(60):
            item = {"item": rnd.randint(1, 12), "amount": rnd.randint(-2, 2),
                    "sign": rnd.choice([1, -1]), "edition": rnd.randint(1, 2)}
            rows.append((batch, "stock", f"2031-05-0{rnd.randint(1, 4)}", json.dumps(item)))
    return spark.createDataFrame(rows, "wf_id bigint, wf_name string, wf_key string, wf_data string")


def shown(store, spec) -> Counter:
    return Counter(map(tuple, read_target(store, spec).drop("insert_time").collect()))


@pytest.mark.parametrize("policy", POLICIES)
def test_batches_loaded_one_by_one_read_like_one_load(spark, policy):
    spec = FeedSpec("stock", "stock_target", "optimize", ("item",), merge_policy=policy,
                    fields=FIELDS, check_in=False, check_out=False, **POLICIES[policy])
    together, apart = (open_store(spark, tempfile.mkdtemp(prefix="merging-", dir="/tmp"),
                                  envelope(spark), scenario.empty_ledger(spark))
                       for _ in range(2))
    load_feed(together, spec, scenario.LOAD_TS)
    load_feed(apart, spec, scenario.LOAD_TS, batches=[1])
    before = set(apart.read(spec.target).inputFiles())
    load_feed(apart, spec, scenario.LOAD_TS.replace(hour=8), batches=[2])
    assert before < set(apart.read(spec.target).inputFiles())
    want = shown(together, spec)
    assert want and shown(apart, spec) == want
    compact_target(apart, spec)
    assert shown(apart, spec) == want

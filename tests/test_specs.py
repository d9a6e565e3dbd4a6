"""Feed spec validation, target layouts and the job list, on spec rows built here."""

from __future__ import annotations

from feedload.__main__ import main
from feedload.plans.feeds import read_specs, spec_problems, target_schemas
from feedload.sources.tables import ddl

GOOD = ("good", "gp_good", "optimize", ["id"], "replacing", "wf_id", None,
        ["id", "v"], ["long", "string"], True, True, True)
# Made-up specs, each with one kind of problem (the last with two).
BAD = [
    ("mode", "t", "merge", ["id"], None, None, None, ["id"], ["long"], True, True, True),
    ("policy", "t", "optimize", ["id"], "newest", None, None, ["id"], ["long"], True, True, True),
    ("mismatch", "t", "delete", ["wf_key"], "summing", None, None, ["id"], ["long"], True, True,
     True),
    ("nopolicy", "t", "optimize", ["id"], None, None, None, ["id"], ["long"], True, True, True),
    ("nosign", "t", "optimize", ["id"], "collapsing", "wf_id", None, ["id"], ["long"], True,
     True, True),
    ("noversion", "t", "optimize", ["id"], "versioned_collapsing", None, "s", ["id", "s"],
     ["long", "int"], True, True, True),
    ("nokey", "t", "drop", [], None, None, None, ["id"], ["long"], True, True, True),
    ("column", "t", "optimize", ["ID"], "replacing", "wf_id", None, ["id"], ["long"], True, True,
     True),
    ("fields", "t", None, [], None, None, None, ["id", "x"], ["long", "float"], True, True, True),
    ("twice", "t", None, ["nope"], "summing", None, None, ["id"], ["long"], True, True, True),
]


def test_each_problem_is_found(spark):
    specs = spark.createDataFrame([GOOD, *BAD], ddl("feed_specs"))
    got = sorted(tuple(r) for r in spec_problems(specs).collect())
    assert got == sorted([
        ("mode", "unknown_mode"), ("policy", "unknown_policy"),
        ("mismatch", "policy_mode_mismatch"), ("nopolicy", "policy_mode_mismatch"),
        ("nosign", "missing_sign"), ("noversion", "missing_version"), ("nokey", "missing_key"),
        ("column", "unknown_column"), ("fields", "field_mismatch"),
        ("twice", "policy_mode_mismatch"), ("twice", "unknown_column"),
    ])


def test_target_layout_and_spec_reading(spark):
    specs = spark.createDataFrame([GOOD], ddl("feed_specs"))
    layout = [(r["position"], r["column_name"], r["spark_type"])
              for r in target_schemas(specs).orderBy("position").collect()]
    assert layout == [(1, "insert_time", "timestamp_ntz"), (2, "id", "bigint"),
                      (3, "v", "string"), (4, "wf_key", "string"), (5, "wf_id", "bigint")]
    spec = read_specs(specs)["good"]
    assert spec.columns == [name for _, name, _ in layout]
    assert spec.merge_order() == ["wf_id", "insert_time", "v", "wf_key"]


def test_command_line_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "check_input" in out and "run_exchange" in out

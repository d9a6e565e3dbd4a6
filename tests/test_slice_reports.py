"""Late and missing slice reports on built rows with awkward keys."""

from __future__ import annotations

import datetime as dt

from feedload.operators import reconcile
from feedload.sources.tables import ddl

SEAL = "2024-03-10 08:00:00"


def envelope(spark, rows):
    return spark.createDataFrame(rows, ddl("exchange"))


def ledger(spark, rows):
    return spark.createDataFrame(rows, ddl("ledger"))


def test_late_slices(spark):
    env = envelope(spark, [
        (1, "f", "2024-03-01", "{}"), (1, "f", "2024-03-01", "{}"),  # 9 days late, 2 rows
        (1, "f", "2024-03-07", "{}"),                                 # exactly 3 days: not late
        (1, "f", "2024-03", "{}"), (1, "f", "", "{}"),                # not daily keys
        (1, "f", "2024-02-30", "{}"),                                 # not a real date
        (1, "_gp_exchange", SEAL, "{}"),
        (2, "g", "2024-01-01", "{}"),                                 # sealed per the ledger
        (3, "h", "2024-01-01", "{}"),                                 # no seal time at all
    ])
    led = ledger(spark, [(dt.datetime(2024, 1, 9), "GP_OUT", "g", 1, 2, "{}",
                          "2024-01-08 23:59:59", 2)])
    got = sorted(tuple(r) for r in reconcile.late_slices(env, led).collect())
    assert got == [(1, "f", "2024-03-01", dt.date(2024, 3, 10), 9, 2),
                   (2, "g", "2024-01-01", dt.date(2024, 1, 8), 7, 1)]


def test_missing_slices(spark):
    env = envelope(spark, [
        (1, "f", "2024-03-01", "{}"), (1, "f", "2024-03-04", "{}"), (1, "f", "2024-03", "{}"),
        (1, "m", "2024-03", "{}"),                       # monthly feed: no daily keys
        (1, "_gp_exchange", SEAL, '{"wf_key":"2024-02-20"}'),
    ])
    led = ledger(spark, [
        (dt.datetime(2024, 3, 1), "GP_OUT", "f", 1, 1, '{"wf_key":"2024-02-27"}', SEAL, 1),
        (dt.datetime(2024, 3, 1), "CH_IN", "f", 1, 1, "{}", "2024-03-02", 1),
        (dt.datetime(2024, 3, 1), "CH_IN", "z", 1, 1, "{}", "2024-01-01", 1),  # not staged
    ])
    got = sorted((r["wf_name"], r["day"]) for r in reconcile.missing_slices(env, led).collect())
    assert got == [("f", dt.date(2024, 2, 28)), ("f", dt.date(2024, 2, 29)),
                   ("f", dt.date(2024, 3, 3))]


def test_ledger_reconcile_statuses_and_tie_breaks(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    out = '{"wf_key":"%s"}'
    led = ledger(spark, [
        (t1, "GP_OUT", "f", 5, 0, out % "a", SEAL, 1), (t2, "GP_OUT", "f", 6, 0, out % "a", SEAL, 1),
        (t2, "CH_IN", "f", 6, 0, "{}", "a", 1),                          # newest declared 6: ok
        (t1, "GP_OUT", "f", 4, 0, out % "b", SEAL, 1), (t1, "GP_OUT", "f", 7, 0, out % "b", SEAL, 1),
        (t1, "CH_IN", "f", 5, 0, "{}", "b", 1),                          # tie -> 7: short
        (t1, "GP_OUT", "f", 2, 0, out % "c", SEAL, 1),
        (t1, "CH_IN", "f", 3, 0, "{}", "c", 1),                          # over
        (t1, "GP_OUT", "f", 2, 0, out % "d", SEAL, 1),                   # not loaded
        (t1, "CH_IN", "f", 1, 0, "{}", "e", 1),                          # undeclared
        (t1, "GP_OUT", "_gp_exchange", 9, 0, out % SEAL, SEAL, 1),      # control rows ignored
    ])
    got = sorted(tuple(r) for r in reconcile.ledger_reconcile(led).collect())
    assert got == [(1, "f", "a", 6, 6, "ok"), (1, "f", "b", 7, 5, "short"),
                   (1, "f", "c", 2, 3, "over"), (1, "f", "d", 2, None, "not_loaded"),
                   (1, "f", "e", None, 1, "undeclared")]


def test_input_lengths_count_bytes_and_need_declarations(spark):
    def manifest(name, key, total, low, high):
        return (1, "_gp_exchange", SEAL, '{"type":"OUT","wf_name":"%s","wf_key":"%s",'
                '"cnt":2,"sum_len":%s,"min_len":%s,"max_len":%s}' % (name, key, total, low, high))
    env = envelope(spark, [
        (1, "f", "k", '{"s":"é"}'), (1, "f", "k", '{"s":"ab"}'),       # 10 and 10 bytes
        (1, "g", "k", '{"s":"x"}'),
        manifest("f", "k", 20, 10, 10),
        # Made-up manifest without declared lengths: its slice cannot pass.
        (1, "_gp_exchange", SEAL, '{"type":"OUT","wf_name":"g","wf_key":"k","cnt":1}'),
    ])
    got = {r["wf_name"]: (r["sum_len"], r["decl_sum_len"], r["is_ok"])
           for r in reconcile.check_input_lengths(env).collect()}
    assert got == {"f": (20, 20, True), "g": (9, None, False)}


def test_a_date_key_with_a_line_break_is_no_date(spark):
    env = envelope(spark, [(1, "f", "2024-01-01", "{}"), (1, "f", "2024-01-03\n", "{}")])
    days = reconcile.known_slice_days(env, ledger(spark, []))
    assert [str(r["day"]) for r in days.collect()] == ["2024-01-01"]

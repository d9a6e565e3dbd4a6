"""Jobs give the same wall-clock timestamps whatever the session time zone."""

from __future__ import annotations

import pytest

from compare import diff

NAMES = ["unpack_postings", "check_output", "audit_load", "load_summary", "register_manifest",
         "archive_manifest", "seal_postings", "export_aggregate", "late_slices",
         "check_interval", "csv_round_trip", "load_append"]


def test_wall_clock_survives_a_daylight_saving_gap(spark):
    import datetime as dt

    from feedload.functions.text import ntz_literal, ntz_text
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; stored wall-clock time must stay.
        row = spark.range(1).select(
            ntz_literal(dt.datetime(2024, 3, 10, 2, 30, 5)).alias("t"),
            ntz_text(ntz_literal("2024-03-10 02:30:05")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["t"] == dt.datetime(2024, 3, 10, 2, 30, 5)
    assert row["s"] == "2024-03-10 02:30:05"

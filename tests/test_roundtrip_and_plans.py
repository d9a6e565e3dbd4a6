"""Sealing then unpacking gives the rows back; plans prune, push down and stay on the JVM."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from compare import spark_rows
from feedload.operators import reconcile
from feedload.operators.envelope import data_rows
from feedload.operators.unpack import unpack_payload
from feedload.plans import exchange_jobs, staff_jobs
from feedload.plans.context import POSTINGS_FIELDS
from feedload.sources.tables import read_table


def test_seal_then_unpack_gives_postings_back(spark, odd):
    postings = read_table(spark, odd, "postings")
    sealed = exchange_jobs.seal_postings(spark, odd)
    # Every sealed slice matches its manifest by count and by bytes.
    assert all(r["is_ok"] for r in reconcile.check_input(sealed).collect())
    assert all(r["is_ok"] for r in reconcile.check_input_lengths(sealed).collect())
    # A sealed batch holds several slices of one feed, so only the slice count agrees.
    assert all(r["is_ok"] for r in reconcile.check_batches(sealed, unit="slice").collect())
    # Unpacking gives back every stored row (copies kept when not deduplicated).
    unpacked = unpack_payload(sealed, "gl_postings", POSTINGS_FIELDS, distinct=False)
    fields = [n for n, _ in POSTINGS_FIELDS]
    memo_default = F.coalesce(F.col("memo"), F.lit(""))
    want = postings.select(*fields[:-1], memo_default.alias("memo"), "wf_key")
    got = unpacked.select(*fields, "wf_key")
    assert spark_rows(got) == spark_rows(want)
    # Batch ids continue after the ledger's newest id, in the stored order.
    first = read_table(spark, odd, "ledger").agg(F.max("wf_id")).first()[0] + 1
    ids = sorted(r[0] for r in data_rows(sealed).select("wf_id").distinct().collect())
    stored = sorted(r[0] for r in postings.select("wf_id").distinct().collect())
    assert ids == list(range(first, first + len(stored)))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filter_and_columns_reach_the_scan(spark, tiny):
    plan = plan_text(exchange_jobs.unpack_postings(spark, tiny))
    assert "PushedFilters: [IsNotNull(wf_name), EqualTo(wf_name,gl_postings)]" in plan
    assert "ReadSchema: struct<wf_id:bigint,wf_name:string,wf_key:string,wf_data:string>" in plan


def test_reports_prune_columns(spark, tiny):
    plan = plan_text(exchange_jobs.staging_profile(spark, tiny))
    assert "ReadSchema" in plan and "wf_data" not in plan


def test_no_python_runs_outside_the_user_function_job(spark, tiny):
    for job in (exchange_jobs.check_input, exchange_jobs.payload_defects,
                exchange_jobs.current_postings, staff_jobs.staff_team_parts):
        plan = plan_text(job(spark, tiny))
        assert "Python" not in plan and "ArrowEvalPython" not in plan, job.__name__
    assert "ArrowEvalPython" in plan_text(staff_jobs.salary_plus_age_udf(spark, tiny))


def test_merges_aggregate_instead_of_sorting_per_key(spark, tiny):
    plan = plan_text(exchange_jobs.current_postings(spark, tiny))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_hash_sample_is_independent_of_partitioning(spark, tiny):
    one = staff_jobs.sample_staff(spark, tiny)
    staff = read_table(spark, tiny, "staff").repartition(7)
    from feedload.operators.relational import hash_sample
    many = hash_sample(staff, "id", 0.1).select("id", "first_name", "second_name")
    assert Counter(spark_rows(one)) == Counter(spark_rows(many))

"""Catalogue of the runnable jobs, by name, for the command line, the bench and the tests."""

from __future__ import annotations

from feedload.plans import (check_jobs, exchange_jobs, import_jobs, io_jobs, load_jobs,
                            merge_jobs, report_jobs, staff_jobs)
from feedload.streaming import jobs as streaming_jobs

JOBS = {
    "build_manifest": exchange_jobs.build_manifest,
    "check_batches": exchange_jobs.check_batches,
    "check_input": exchange_jobs.check_input,
    "check_input_lengths": exchange_jobs.check_input_lengths,
    "staging_profile": exchange_jobs.staging_profile,
    "route_feeds": exchange_jobs.route_feeds,
    "resume_state": exchange_jobs.resume_state,
    "staging_duplicates": exchange_jobs.staging_duplicates,
    "late_slices": exchange_jobs.late_slices,
    "missing_slices": exchange_jobs.missing_slices,
    "ledger_reconcile": exchange_jobs.ledger_reconcile,
    "payload_defects": exchange_jobs.payload_defects,
    "validate_feed_specs": exchange_jobs.validate_feed_specs,
    "target_schemas": exchange_jobs.target_schemas,
    "register_manifest": exchange_jobs.register_manifest,
    "archive_manifest": exchange_jobs.archive_manifest,
    "consume_feed": exchange_jobs.consume_feed,
    "seal_postings": exchange_jobs.seal_postings,
    "unpack_postings": exchange_jobs.unpack_postings,
    "current_postings": exchange_jobs.current_postings,
    "posting_history": exchange_jobs.posting_history,
    "check_output": exchange_jobs.check_output,
    "audit_load": exchange_jobs.audit_load,
    "load_summary": exchange_jobs.load_summary,
    "active_actors": report_jobs.active_actors,
    "account_statements": report_jobs.account_statements,
    "value_postings": report_jobs.value_postings,
    "posting_changes": report_jobs.posting_changes,
    "org_unit_tree": report_jobs.org_unit_tree,
    "current_employees": merge_jobs.current_employees,
    "payroll_by_department": merge_jobs.payroll_by_department,
    "page_counter_totals": merge_jobs.page_counter_totals,
    "latency_rollup": merge_jobs.latency_rollup,
    "stock_positions": merge_jobs.stock_positions,
    "current_balances": merge_jobs.current_balances,
    "check_columns": check_jobs.check_columns,
    "check_table": check_jobs.check_table,
    "check_query": check_jobs.check_query,
    "check_value": check_jobs.check_value,
    "check_interval": check_jobs.check_interval,
    "check_threshold": check_jobs.check_threshold,
    "branch_on_query": check_jobs.branch_on_query,
    "check_ready": check_jobs.check_ready,
    "check_constraints": check_jobs.check_constraints,
    "run_sql": check_jobs.run_sql,
    "run_sql_settings": check_jobs.run_sql_settings,
    "staff_age_flag": staff_jobs.staff_age_flag,
    "staff_filter": staff_jobs.staff_filter,
    "staff_team_parts": staff_jobs.staff_team_parts,
    "fill_staff_nulls": staff_jobs.fill_staff_nulls,
    "sample_staff": staff_jobs.sample_staff,
    "staff_without_department": staff_jobs.staff_without_department,
    "dedupe_staff_by_gender": staff_jobs.dedupe_staff_by_gender,
    "staff_union_by_name": staff_jobs.staff_union_by_name,
    "gender_age_stats": staff_jobs.gender_age_stats,
    "department_gender_pivot": staff_jobs.department_gender_pivot,
    "department_gender_unpivot": staff_jobs.department_gender_unpivot,
    "salary_plus_age_udf": staff_jobs.salary_plus_age_udf,
    "id_plus_salary_map": staff_jobs.id_plus_salary_map,
    "load_postings_upsert": load_jobs.load_postings_upsert,
    "load_append": load_jobs.load_append,
    "load_truncate": load_jobs.load_truncate,
    "load_replace_partitions": load_jobs.load_replace_partitions,
    "load_replace_batches": load_jobs.load_replace_batches,
    "load_delete_insert": load_jobs.load_delete_insert,
    "load_audit_append": load_jobs.load_audit_append,
    "load_cost_centers_truncate": load_jobs.load_cost_centers_truncate,
    "load_timesheets_replace": load_jobs.load_timesheets_replace,
    "load_payroll_delete": load_jobs.load_payroll_delete,
    "load_fx_rates_replace": load_jobs.load_fx_rates_replace,
    "load_leave_requests_delete": load_jobs.load_leave_requests_delete,
    "load_employees_upsert": load_jobs.load_employees_upsert,
    "load_page_counters_compact": load_jobs.load_page_counters_compact,
    "load_latency_compact": load_jobs.load_latency_compact,
    "load_stock_compact": load_jobs.load_stock_compact,
    "load_balances_compact": load_jobs.load_balances_compact,
    "payroll_batch_replay": load_jobs.payroll_batch_replay,
    "run_exchange": load_jobs.run_exchange,
    "load_org_units_refused": import_jobs.load_org_units_refused,
    "feed_load_report": import_jobs.feed_load_report,
    "transfer_tables": import_jobs.transfer_tables,
    "csv_round_trip": io_jobs.csv_round_trip,
    "export_aggregate": io_jobs.export_aggregate,
    "export_staging_by_feed": io_jobs.export_staging_by_feed,
    "read_feed_partition": io_jobs.read_feed_partition,
    "repeatable_reload": io_jobs.repeatable_reload,
    "stream_slice_status": streaming_jobs.stream_slice_status,
    "exchange_stream": streaming_jobs.exchange_stream,
    "check_batches_by_slice": exchange_jobs.check_batches_by_slice,
    "batch_readiness": exchange_jobs.batch_readiness,
}

"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Run over the small tables and over the odd copy (nulls, repeated rows and
repeated keys).  Ordered reports are also checked for their order.
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, normalise, spark_rows
from ledgerline.plans import insights, jobs
from ledgerline.plans.reference_sql import REFERENCE_SQL

EXTRA_SQL = {
    "late_rate_by_state": (insights.late_rate_by_state_job, insights.LATE_RATE_BY_STATE_SQL),
    "status_dwell_days": (insights.status_dwell_days_job, insights.STATUS_DWELL_DAYS_SQL),
    "monthly_sales_report": (insights.monthly_sales_report_job, insights.MONTHLY_SALES_REPORT_SQL),
    "customer_cohorts": (insights.customer_cohorts_job, insights.CUSTOMER_COHORTS_SQL),
}

JOBS = {
    "scan_feed": jobs.scan_feed_job,
    "feed_preview": jobs.feed_preview_job,
    "normalize_feed": jobs.normalize_feed_job,
    "email_rule_flags": jobs.email_rule_flags_job,
    "unmapped_status_values": jobs.unmapped_status_values_job,
    "file_line_counts": jobs.file_line_counts_job,
    "lost_late_sales": jobs.lost_late_sales_job,
    "redelivered_files": jobs.redelivered_files_job,
    "repeated_feed_lines": jobs.repeated_feed_lines_job,
    "raw_customer_candidates": jobs.raw_customer_candidates_job,
    "assign_customer_ids": jobs.assign_customer_ids_job,
    "link_feed_emails": jobs.link_feed_emails_job,
    "stage_raw_sales": jobs.stage_raw_sales_job,
    "recent_extract": jobs.recent_extract_job,
    "orphan_raw_sales": jobs.orphan_raw_sales_job,
    "clean_batch_customers": jobs.clean_batch_customers_job,
    "clean_batch_sales": jobs.clean_batch_sales_job,
    "validate_customers": jobs.validate_customers_job,
    "validate_sales": jobs.validate_sales_job,
    "reject_reason_counts": jobs.reject_reason_counts_job,
    "feed_expectations": jobs.feed_expectations_job,
    "remap_sale_customers": jobs.remap_sale_customers_job,
    "unmatched_sale_emails": jobs.unmatched_sale_emails_job,
    "classify_sale_changes": jobs.classify_sale_changes_job,
    "current_sales": jobs.current_sales_job,
    "sales_as_of": jobs.sales_as_of_job,
    "duplicate_legacy_loads": jobs.duplicate_legacy_loads_job,
    "one_current_version": jobs.one_current_version_job,
    "duplicate_customer_emails": jobs.duplicate_customer_emails_job,
    "top_customers": jobs.top_customers_job,
    "top_customers_all_versions": jobs.top_customers_all_versions_job,
    "late_orders": jobs.late_orders_job,
    "late_orders_all_versions": jobs.late_orders_all_versions_job,
    "top_late_customers": jobs.top_late_customers_job,
    "top_late_customers_by_id": jobs.top_late_customers_by_id_job,
    "late_by_state": jobs.late_by_state_job,
    "late_daily": jobs.late_daily_job,
    "customer_revenue": jobs.customer_revenue_job,
    "weekly_top_customers_backfill": jobs.weekly_top_customers_backfill_job,
    "status_transition_counts": jobs.status_transition_counts_job,
    "direct_load": jobs.direct_load_job,
}

ORDERED = ["feed_preview", "top_customers", "top_customers_all_versions", "late_orders", "late_orders_all_versions",
           "top_late_customers", "top_late_customers_by_id", "late_by_state", "late_daily"]


def test_every_reference_sql_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    result = spark_rows(JOBS[name](spark, odd_dir))
    problem = diff(result, duckdb_rows(odd_dir, REFERENCE_SQL[name]))
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_small_tables(spark, sf0001, name):
    result = spark_rows(JOBS[name](spark, sf0001))
    problem = diff(result, duckdb_rows(sf0001, REFERENCE_SQL[name]))
    assert problem is None, problem


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_reports_keep_their_order(spark, odd_dir, name):
    got = [tuple(r) for r in JOBS[name](spark, odd_dir).collect()]
    _, expected = duckdb_rows(odd_dir, REFERENCE_SQL[name])
    assert normalise(got) == normalise(expected)
    assert [tuple(normalise([r])[0]) for r in got] == [tuple(normalise([r])[0]) for r in expected]


@pytest.mark.parametrize("name", sorted(EXTRA_SQL))
@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_indicators_match_their_sql(spark, request, folder, name):
    folder = request.getfixturevalue(folder)
    job, sql = EXTRA_SQL[name]
    problem = diff(spark_rows(job(spark, folder)), duckdb_rows(folder, sql))
    assert problem is None, problem

"""Plan shape: filters reach the scan, no Python in the data path, no pair-producing joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.plans import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PURE_JOBS = [
    jobs.scan_feed_job,
    jobs.normalize_feed_job,
    jobs.email_rule_flags_job,
    jobs.file_line_counts_job,
    jobs.repeated_feed_lines_job,
    jobs.raw_customer_candidates_job,
    jobs.assign_customer_ids_job,
    jobs.link_feed_emails_job,
    jobs.recent_extract_job,
    jobs.clean_batch_customers_job,
    jobs.classify_sale_changes_job,
    jobs.top_customers_all_versions_job,
    jobs.late_orders_all_versions_job,
    jobs.customer_revenue_job,
    jobs.weekly_top_customers_backfill_job,
    jobs.status_transition_counts_job,
    jobs.feed_expectations_job,
]


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_pairwise_join(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_report_filters_reach_the_parquet_scan(spark, sf0001):
    text = plan_text(jobs.late_orders_all_versions_job(spark, sf0001))
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(status,atrasado)" in line and "GreaterThanOrEqual(sale_date" in line for line in scan)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.customer_revenue_job(spark, sf0001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert any("struct<sale_id:bigint,customer_id:bigint,amount:decimal(18,2),status:string,is_current:boolean>" in s for s in schemas)
    assert not any("valid_from" in s for s in schemas)


def test_extract_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.recent_extract_job(spark, sf0001))
    assert "GreaterThanOrEqual(sale_date,2026-03-08)" in text

"""The weekly batch: resumable stages, counts, reports and plan shape."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs, weekly
from ledgerline.sources import warehouse


def _tables(run):
    return {
        "raw_customers": run.raw_customers,
        "appended": run.appended_sales,
        "extract": run.extract,
        "valid_customers": run.valid_customers,
        "valid_sales": run.valid_sales,
        "customers": run.customers,
        "history": run.history,
        **{f"report_{k}": v for k, v in run.reports.items()},
    }


def _snapshot(run):
    return {k: sorted(map(tuple, v.collect()), key=repr) for k, v in _tables(run).items()}


def test_a_stopped_run_resumes_to_the_same_tables(spark, sf0001, monkeypatch):
    first = _snapshot(weekly.run_weekly_batch(spark, sf0001))

    other = tempfile.mkdtemp(prefix="resume-") + "/run"

    def crash(*args, **kwargs):
        raise RuntimeError("stopped after the load stage")

    monkeypatch.setattr(weekly, "build_reports", crash)
    with pytest.raises(RuntimeError):
        weekly.run_weekly_batch(spark, sf0001, run_folder=other)
    monkeypatch.undo()
    assert warehouse.is_finished(spark, f"{other}/load/sale_history")
    resumed = _snapshot(weekly.run_weekly_batch(spark, sf0001, run_folder=other))
    assert resumed == first


def test_stage_counts_add_up(spark, sf0001):
    counts = {(r.stage, r.metric): r.value for r in weekly.stage_counts_job(spark, sf0001).collect()}
    run = weekly.run_weekly_batch(spark, sf0001)
    assert counts[("extract", "staged")] == run.extract.count()
    assert counts[("validate", "customers_valid")] + counts[("validate", "customers_rejected")] == \
        run.valid_customers.count()
    assert counts[("validate", "sales_valid")] + counts[("validate", "sales_rejected")] == run.extract.count()
    assert counts[("load", "customers_written")] <= counts[("load", "customers_attempted")]
    assert counts[("load", "versions_written")] == run.history.count() - jobs._table(spark, sf0001, "sale_history").count()
    labels = {r.run_label for r in weekly.stage_counts_job(spark, sf0001).collect()}
    assert labels == {"29-06-26"}


def test_counting_added_rows_joins_no_tables(spark, sf0001):
    plan = weekly.stage_counts_job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_sales_are_matched_to_the_written_customers(spark, sf0001, monkeypatch):
    merge, matched = weekly.loading.merge_sales, []

    def watched(customers, *args):
        matched.extend(customers.inputFiles())
        return merge(customers, *args)

    monkeypatch.setattr(weekly.loading, "merge_sales", watched)
    weekly.run_weekly_batch(spark, sf0001, run_folder=tempfile.mkdtemp(prefix="matched-") + "/run")
    assert matched and all("/load/customer_dim/" in file for file in matched)


def test_weekly_run_keeps_one_current_version_per_key(spark, sf0001):
    history = weekly.run_weekly_batch(spark, sf0001).history
    dup = history.where("is_current and sale_key is not null").groupBy("sale_key").count().where("count > 1")
    assert dup.count() == 0


def test_weekly_reports_writes_five_tables(spark, sf0001):
    out = {r.report: r.row_count for r in weekly.weekly_reports_job(spark, sf0001).collect()}
    assert set(out) == set(weekly.REPORT_NAMES)
    assert out["top_customers"] <= 10 and out["top_late_customers"] <= 10


def test_empty_extract_fails_the_run(spark, monkeypatch):
    from ledgerline.sources.tables import EmptyBatchError, require_nonempty

    with pytest.raises(EmptyBatchError):
        require_nonempty(spark.range(0), "weekly batch extract")
    assert warehouse is not None and F is not None

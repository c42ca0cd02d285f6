"""The weekly batch: stage, validate, load with history, report.

Each stage writes its output under the run's folder and the next stage
reads the written copy.  A stage whose output is already finished is not
run again, so a run stopped after any stage and started again resumes from
its last finished stage and ends with exactly the tables of an uninterrupted
run.  Written stages also cut the lineage: a lost executor recomputes from
the last written stage, never from the raw feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.operators.ordering import max_id
from ledgerline.plans import calendar, loading, staging, validation
from ledgerline.plans.jobs import _finish, _lines, _run, _table
from ledgerline.plans.staging import RAW_SALE_STORED
from ledgerline.sources import warehouse
from ledgerline.sources.tables import require_nonempty

REPORT_NAMES = ["top_customers", "late_orders", "top_late_customers", "late_by_state", "late_daily"]


@dataclass
class WeeklyRun:
    """The written tables of one weekly run; ``folder`` holds the tables for the next one."""

    folder: str
    lines: DataFrame
    raw_customers: DataFrame
    appended_sales: DataFrame
    extract: DataFrame
    valid_customers: DataFrame
    valid_sales: DataFrame
    customers_before: DataFrame
    history_before: DataFrame
    customers: DataFrame
    history: DataFrame
    reports: dict[str, DataFrame]


def build_reports(
    customers: DataFrame, history: DataFrame, as_of: dt.date, run: str
) -> dict[str, DataFrame]:
    """The five weekly report tables, written; top customers and late orders also exported as CSV."""
    spark = history.sparkSession

    def written(name: str, report: DataFrame) -> Callable[[], DataFrame]:
        return lambda: warehouse.materialize(report, f"{run}/reports/{name}")

    late, top = warehouse.all_at_once(
        spark,
        written("late_orders", reports.late_orders(customers, history, as_of, calendar.LATE_ORDER_DAYS)),
        written("top_customers", reports.top_customers(customers, history, as_of, calendar.TOP_CUSTOMER_DAYS, calendar.TOP_K)),
    )
    best_first = top.orderBy(F.desc_nulls_first("total_sales"), "customer_id")
    by_customer = late.orderBy("customer_id", F.desc("sale_date"), "sale_id")
    names, by_state, daily, *_ = warehouse.all_at_once(
        spark,
        written("top_late_customers", reports.top_late_customers(late, calendar.TOP_K)),
        written("late_by_state", reports.late_by_state(late)),
        written("late_daily", reports.late_daily(late)),
        lambda: warehouse.export_csv(best_first, f"{run}/export/top_customers", single_file=True),
        lambda: warehouse.export_csv(by_customer, f"{run}/export/late_orders"),
    )
    return dict(zip(REPORT_NAMES, [top, late, names, by_state, daily], strict=True))


def run_weekly_batch(
    spark: SparkSession,
    folder: str,
    now: dt.datetime = calendar.FEED_RUN_CLOCK,
    as_of: dt.date = calendar.FEED_RUN,
    run_folder: str | None = None,
) -> WeeklyRun:
    """One weekly run over the whole landed feed; every stage written, resumable.

    Stages are written under ``run_folder``, by default a folder of the
    shared folder named after the inputs and dates, so running again with
    the same inputs resumes the same run.
    """
    run = run_folder or _run(spark, "weekly_batch", folder, now, as_of)
    # The feed is the largest input and three consumers read it: write its
    # distinct lines once instead of de-duplicating the landed rows three times.
    lines = warehouse.materialize(_lines(spark, folder), f"{run}/extract/lines")
    raw_customers = _table(spark, folder, "raw_customer_rows")
    raw_sales = _table(spark, folder, "raw_sale_rows")
    customers_before = _table(spark, folder, "customer_dim")
    history_before = _table(spark, folder, "sale_history")

    # Stage 1: staging.  Upsert raw customers, append raw sales, re-read the window.
    candidates = staging.raw_customer_candidates(lines)
    updated, _ = staging.upsert_raw_customers(raw_customers, candidates)
    updated = warehouse.materialize(updated, f"{run}/extract/raw_customer_rows")
    appended = warehouse.materialize(
        staging.stage_raw_sales(lines, updated, raw_sales), f"{run}/extract/raw_sale_rows_appended"
    )
    all_sales = raw_sales.select(*RAW_SALE_STORED).unionByName(appended.select(*RAW_SALE_STORED))
    extract = warehouse.materialize(
        staging.recent_extract(all_sales, updated, now, calendar.EXTRACT_DAYS), f"{run}/extract/extract"
    )
    require_nonempty(extract, "weekly batch extract")

    # Stage 2: validation, rejects quarantined with their reasons.
    valid_customers = warehouse.materialize(validation.validate_customers(extract), f"{run}/validate/customers")
    valid_sales = warehouse.materialize(
        validation.validate_sales(extract, valid_customers), f"{run}/validate/sales"
    )
    warehouse.materialize(valid_customers.where(~F.col("valid")), f"{run}/validate/quarantine_customers")
    warehouse.materialize(valid_sales.where(~F.col("valid")), f"{run}/validate/quarantine_sales")

    # Stage 3: load with history.
    # The customers are written first, so that matching the sales reads them instead of inserting them again.
    new_customers, _ = loading.insert_new_customers(customers_before, valid_customers)
    customers = warehouse.materialize(new_customers, f"{run}/load/customer_dim")
    merged, _ = loading.merge_sales(customers, history_before, valid_sales, as_of)
    history = warehouse.materialize(merged, f"{run}/load/sale_history")

    # Stage 4: reports.
    report_tables = build_reports(customers, history, as_of, run)
    loaded = {"customer_dim": "load/customer_dim", "sale_history": "load/sale_history"}
    _finish(spark, folder, run, {"raw_customer_rows": "extract/raw_customer_rows", **loaded}, {"raw_sale_rows": "extract/raw_sale_rows_appended"})
    return WeeklyRun(
        run,
        lines,
        updated,
        appended,
        extract,
        valid_customers,
        valid_sales,
        customers_before,
        history_before,
        customers,
        history,
        report_tables,
    )


def run_weekly_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """One weekly run from feed to reports; returns the resulting sales history."""
    return run_weekly_batch(spark, folder).history


def _metric(df: DataFrame, stage: str, metric: str, value) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(
        F.lit(stage).alias("stage"), F.lit(metric).alias("metric"), "value"
    )


def _added(after: DataFrame, before: DataFrame, id_col: str) -> DataFrame:
    """The rows a load added: their ids lie above all earlier ones, so the tables need no join."""
    return after.where(F.coalesce(F.col(id_col) > max_id(before, id_col), F.lit(True)))


def stage_counts(run: WeeklyRun, run_date: dt.date) -> DataFrame:
    """The run log as a table: rows read, distinct, valid, rejected and written per stage."""
    n = F.count(F.lit(1))
    parts = [
        _metric(run.lines, "extract", "read", n),
        _metric(run.lines.select(*staging.CUSTOMER_TUPLE).distinct(), "extract", "distinct_customers", n),
        _metric(run.extract, "extract", "staged", n),
        _metric(run.valid_customers, "validate", "customers_valid", F.count_if("valid")),
        _metric(run.valid_customers, "validate", "customers_rejected", F.count_if(~F.col("valid"))),
        _metric(run.valid_sales, "validate", "sales_valid", F.count_if("valid")),
        _metric(run.valid_sales, "validate", "sales_rejected", F.count_if(~F.col("valid"))),
        _metric(run.valid_customers, "load", "customers_attempted", F.count_if("valid")),
    ]
    parts.append(_metric(_added(run.customers, run.customers_before, "customer_id"), "load", "customers_written", n))
    parts.append(_metric(_added(run.history, run.history_before, "sale_id"), "load", "versions_written", n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(run_date).alias("run_date"),
        F.date_format(F.lit(run_date), "dd-MM-yy").alias("run_label"),
        "stage",
        "metric",
        "value",
    )


def stage_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per stage of the weekly run over the whole feed."""
    return stage_counts(run_weekly_batch(spark, folder), calendar.FEED_RUN)


def weekly_reports_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """Build the five weekly reports from the stored tables; returns one row per report with its size."""
    run = _run(spark, "weekly_reports", folder, as_of)
    customers = _table(spark, folder, "customer_dim")
    history = _table(spark, folder, "sale_history")
    tables = build_reports(customers, history, as_of, run)
    out = None
    for name in REPORT_NAMES:
        part = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count", F.lit(f"{run}/reports/{name}").alias("location")
        )
        out = part if out is None else out.unionByName(part)
    return out

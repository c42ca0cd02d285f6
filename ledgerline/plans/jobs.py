"""Runnable jobs: each takes a Spark session and the folder holding the tables.

A job reads the stored tables it needs (``<folder>/<table>.parquet``), plans
its work with the operators of this package and returns the result as a
DataFrame.  Jobs that change a table write the new version under the
session's shared folder (``spark.checkpoint.dir``), never over their input,
and return what they wrote.  Dates default to the pipeline's run calendar.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.operators.merge import classify_changes, scd2_merge
from ledgerline.operators.quality import between, has_date_type, matches_pattern, not_null, run_suites
from ledgerline.plans import audits, calendar, loading, staging, validation
from ledgerline.plans.staging import position_buckets, position_order
from ledgerline.sources import warehouse
from ledgerline.sources.feed import FEED_COLUMNS, FEED_ORDER, feed_lines, file_order, scan_feed
from ledgerline.schemas import HISTORY_COLUMNS
from ledgerline.sources.tables import read_table, record_tables


def _table(spark: SparkSession, folder: str, name: str, optional: bool = False) -> DataFrame:
    return read_table(spark, folder, name, optional=optional)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed lines; a missing feed reads as an empty batch."""
    return feed_lines(
        _table(spark, folder, "feed_rows", optional=True), _table(spark, folder, "feed_files", optional=True)
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's file order table: one row per file with its rank in arrival order."""
    return file_order(_table(spark, folder, "feed_rows", optional=True), _table(spark, folder, "feed_files", optional=True))


def absolute(folder: str) -> str:
    """A local folder by its full path, so that later runs find it from anywhere."""
    return folder if ":/" in folder else os.path.abspath(folder)


def _run(spark: SparkSession, job: str, folder: str, *params: object) -> str:
    """The run's folder: the same while the input stays as it is, so a stopped run resumes and a changed feed runs anew."""
    return warehouse.run_dir(spark, job, absolute(folder), warehouse.input_state(spark, folder), *params)


def _finish(spark: SparkSession, folder: str, run: str, replaced: dict[str, str] | None = None, appended: dict[str, str] | None = None) -> str:
    """Make the run's folder the tables of ``folder`` with the tables written under ``run``."""
    written = [{name: warehouse.finished_version(spark, f"{run}/{path}") for name, path in (names or {}).items()} for names in (replaced, appended)]
    return record_tables(spark, run, absolute(folder), *written)


# --------------------------------------------------------------------------
# Feed scans and audits


def scan_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed rows, one per line of each distinct file, null tokens as nulls."""
    return scan_feed(_lines(spark, folder))


def feed_preview_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of the feed in feed order, as landed."""
    return _lines(spark, folder).orderBy(*FEED_ORDER).limit(n).select(*FEED_COLUMNS)


def normalize_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with conformed text fields."""
    return audits.normalize_feed(_lines(spark, folder))


def email_rule_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three email rules judged for every feed line."""
    return audits.email_rule_flags(_lines(spark, folder))


def unmapped_status_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status texts of the feed outside the status vocabulary, with line counts."""
    return audits.unmapped_status_values(_lines(spark, folder))


def file_line_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: lines and lines with missing or unreadable fields."""
    return audits.file_line_counts(_lines(spark, folder))


def lost_late_sales_job(spark: SparkSession, folder: str, days: int = calendar.EXTRACT_DAYS) -> DataFrame:
    """Feed lines the staging re-read would never pass on: too old, or undated."""
    return audits.lost_late_sales(_lines(spark, folder), days)


def redelivered_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files delivered more than once."""
    return audits.redelivered_files(_table(spark, folder, "feed_files"))


def repeated_feed_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line contents repeated inside the feed batch."""
    return audits.repeated_feed_lines(_lines(spark, folder), _files(spark, folder))


# --------------------------------------------------------------------------
# Staging


def raw_customer_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer tuples of the feed at their first position."""
    return staging.raw_customer_candidates(_lines(spark, folder), _files(spark, folder)).drop("_pos")


def _written_candidates(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The feed's distinct customer tuples, written once in the run's folder.

    The merges read them three or four times (first rows per email, null
    emails, id numbering); reading the written table spares recomputing the
    feed de-duplication for each and cuts the lineage there.
    """
    candidates = staging.raw_customer_candidates(_lines(spark, folder), _files(spark, folder))
    return warehouse.materialize(candidates, f"{run}/candidates")


def assign_customer_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh dense raw ids for feed customers not yet staged."""
    candidates = _written_candidates(spark, folder, _run(spark, "assign_customer_ids", folder))
    return staging.assign_customer_ids(candidates, _table(spark, folder, "raw_customer_rows")).drop("_pos")


def upsert_raw_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's customer tuples into the raw customers; writes the new table."""
    run = _run(spark, "upsert_raw_customers", folder)
    candidates = _written_candidates(spark, folder, run)
    updated, _ = staging.upsert_raw_customers(_table(spark, folder, "raw_customer_rows"), candidates)
    return warehouse.materialize(updated, f"{run}/raw_customer_rows")


def link_feed_emails_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line's stored raw customer by exact email, flagged when missing."""
    linked = staging.link_emails(_lines(spark, folder), _table(spark, folder, "raw_customer_rows"))
    return linked.select("feed_file", "line_no", "email", "raw_customer_id", "flag_valid")


def _staged_tables(spark: SparkSession, folder: str, job: str, *params: object) -> tuple[DataFrame, DataFrame, str]:
    """Upsert the raw customers and append the raw sales; both written, both read back.

    The run's folder then holds the next run's tables: stored and appended raw
    sales read as one table there, and no stored row is copied.
    """
    run = _run(spark, job, folder, *params)
    lines = warehouse.materialize(_lines(spark, folder), f"{run}/lines")
    candidates = staging.raw_customer_candidates(lines)
    updated, _ = staging.upsert_raw_customers(_table(spark, folder, "raw_customer_rows"), candidates)
    updated = warehouse.materialize(updated, f"{run}/raw_customer_rows")
    appended = staging.stage_raw_sales(lines, updated, _table(spark, folder, "raw_sale_rows"))
    appended = warehouse.materialize(appended, f"{run}/raw_sale_rows_appended")
    _finish(spark, folder, run, {"raw_customer_rows": "raw_customer_rows"}, {"raw_sale_rows": "raw_sale_rows_appended"})
    return updated, appended, run


def stage_raw_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append one raw sale per feed line after the customer upsert; returns the appended rows."""
    _, appended, _ = _staged_tables(spark, folder, "stage_feed")
    return appended


def stage_feed_job(
    spark: SparkSession, folder: str, now: dt.datetime = calendar.FEED_RUN_CLOCK, days: int = calendar.EXTRACT_DAYS
) -> DataFrame:
    """Stage the feed into the raw tables, then re-read the last ``days`` of raw sales."""
    updated, _, run = _staged_tables(spark, folder, "stage_feed")
    return staging.recent_extract(_table(spark, run, "raw_sale_rows"), updated, now, days)


def recent_extract_job(
    spark: SparkSession, folder: str, now: dt.datetime = calendar.NEXT_RUN_CLOCK, days: int = calendar.EXTRACT_DAYS
) -> DataFrame:
    """The last ``days`` of stored raw sales with their raw customers."""
    return staging.recent_extract(
        _table(spark, folder, "raw_sale_rows"), _table(spark, folder, "raw_customer_rows"), now, days
    )


def orphan_raw_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales without a usable raw customer."""
    return staging.missing_customer_sales(
        _table(spark, folder, "raw_sale_rows"), _table(spark, folder, "raw_customer_rows")
    )


# --------------------------------------------------------------------------
# Cleaning and validation of the next run's extract


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return recent_extract_job(spark, folder)


def clean_batch_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient cleaning of the extract's customers."""
    return validation.clean_customers(_extract(spark, folder))


def clean_batch_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient cleaning of the extract's sales."""
    return validation.clean_sales(_extract(spark, folder))


def _validated(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, str]:
    """Validate the extract's customers and sales; both results are written, rejects quarantined."""
    run = _run(spark, "validate", folder, calendar.NEXT_RUN_CLOCK)
    extract = _extract(spark, folder)
    customers = warehouse.materialize(validation.validate_customers(extract), f"{run}/validated_customers")
    sales = warehouse.materialize(validation.validate_sales(extract, customers), f"{run}/validated_sales")
    warehouse.materialize(customers.where(~F.col("valid")), f"{run}/quarantine_customers")
    warehouse.materialize(sales.where(~F.col("valid")), f"{run}/quarantine_sales")
    return customers, sales, run


def validate_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strict validation of the extract's customers, with reasons for rejects."""
    return _validated(spark, folder)[0]


def validate_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strict validation of the extract's sales, with reasons for rejects."""
    return _validated(spark, folder)[1]


def reject_reason_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected customers and sales per reason."""
    customers, sales, _ = _validated(spark, folder)
    return validation.reject_reason_counts(customers, sales)


def feed_expectations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two named rule suites over the cleaned customers and sales."""
    extract = _extract(spark, folder)
    return run_suites(
        {
            "customers": (validation.clean_customers(extract), [not_null("name"), matches_pattern("email")]),
            "sales": (
                validation.clean_sales(extract),
                [not_null("raw_customer_id"), between("amount", 0, 100000), has_date_type("sale_date")],
            ),
        }
    )


# --------------------------------------------------------------------------
# Loading


def insert_new_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the valid customers absent by email; writes and returns the whole customer table."""
    customers, _, run = _validated(spark, folder)
    updated, _ = loading.insert_new_customers(_table(spark, folder, "customer_dim"), customers)
    return warehouse.materialize(updated, f"{run}/customer_dim")


def remap_sale_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales with their curated customer id found by email."""
    _, sales, _ = _validated(spark, folder)
    return loading.remap_sale_customers(sales, _table(spark, folder, "customer_dim"))


def unmatched_sale_emails_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales whose email matches no curated customer."""
    _, sales, _ = _validated(spark, folder)
    return loading.unmatched_sale_emails(sales, _table(spark, folder, "customer_dim"))


def _as_versions(sales: DataFrame, as_of: dt.date, key: Column) -> DataFrame:
    """Loaded sales as rows of the sales table: open and never versioned."""
    return sales.withColumns(
        {"sale_key": key, "valid_from": F.lit(as_of), "valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)}
    ).select(*HISTORY_COLUMNS)


def load_append_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.NEXT_RUN) -> DataFrame:
    """Older load: insert customers, append matched sales without history; returns the appended sales.

    The folder ``append`` of the run holds the tables with the added rows.
    """
    customers, sales, run = _validated(spark, folder)
    updated, _, appended = loading.load_append(
        _table(spark, folder, "customer_dim"), _table(spark, folder, "sale_history"), customers, sales
    )
    run = f"{run}/append/{as_of}"
    warehouse.materialize(updated, f"{run}/customer_dim")
    appended = warehouse.materialize(_as_versions(appended, as_of, F.lit(None).cast("string")), f"{run}/sales_appended")
    _finish(spark, folder, run, {"customer_dim": "customer_dim"}, {"sale_history": "sales_appended"})
    return appended.select(*loading.DIRECT_COLUMNS)


def load_history_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.NEXT_RUN) -> DataFrame:
    """Current load: insert customers and merge sales into the type-2 history; returns the history."""
    customers, sales, run = _validated(spark, folder)
    updated, _, merged, _ = loading.load_history(
        _table(spark, folder, "customer_dim"), _table(spark, folder, "sale_history"), customers, sales, as_of
    )
    warehouse.materialize(updated, f"{run}/history/{as_of}/customer_dim")
    return warehouse.materialize(merged, f"{run}/history/{as_of}/sale_history")


def direct_load_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.FEED_RUN) -> DataFrame:
    """Load feed lines carrying their own ids by insert-if-absent; returns the sales added.

    The run's folder holds the tables with the added rows; loading the same
    feed into them again adds nothing.
    """
    run = _run(spark, "direct_load", folder, as_of)
    updated, _, sales = loading.direct_load(
        _lines(spark, folder), _table(spark, folder, "customer_dim"), _table(spark, folder, "sale_history")
    )
    warehouse.materialize(updated, f"{run}/customer_dim")
    added = warehouse.materialize(_as_versions(sales, as_of, F.col("sale_id").cast("string")), f"{run}/sales_added")
    _finish(spark, folder, run, {"customer_dim": "customer_dim"}, {"sale_history": "sales_added"})
    return added.select(*loading.DIRECT_COLUMNS)


# --------------------------------------------------------------------------
# Type-2 history from the feed


def _feed_batch(lines: DataFrame) -> DataFrame:
    """Feed lines usable as sale versions: conformed, with a key, customer, date, amount and mapped status."""
    return audits.normalize_feed(lines, keep=["_pos", "received_at"]).where(
        F.col("sale_key").isNotNull()
        & F.col("customer_ref").isNotNull()
        & F.col("sale_date").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("status").isNotNull()
    ).withColumnRenamed("customer_ref", "customer_id")


def _feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The order key of every landed feed row, copies included: a one-column scan to find hot keys."""
    rows = _table(spark, folder, "feed_rows", optional=True)
    return rows.select(F.col("sale_ref").cast("string").alias("sale_key"))


def classify_sale_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label each qualifying feed line new, changed or unchanged against the live history."""
    batch = _feed_batch(_lines(spark, folder))
    history = _table(spark, folder, "sale_history")
    current = history.where(F.col("is_current"))
    labelled = classify_changes(current, batch, "sale_key", "status", "_pos", key_rows=_feed_keys(spark, folder))
    return labelled.select("feed_file", "line_no", "sale_key", "status", "previous_status", "change")


def _merge_feed(history: DataFrame, batch: DataFrame, key_rows: DataFrame) -> DataFrame:
    merged, _ = scd2_merge(
        history,
        batch,
        key="sale_key",
        tracked="status",
        position="_pos",
        id_col="sale_id",
        id_buckets=position_buckets("_pos"),
        id_order=position_order("_pos"),
        key_rows=key_rows,
    )
    return merged


def scd2_merge_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.FEED_RUN) -> DataFrame:
    """Type-2 merge of the whole feed into the history as of one load date; writes a new table."""
    batch = _feed_batch(_lines(spark, folder)).withColumn("_as_of", F.lit(as_of))
    merged = _merge_feed(_table(spark, folder, "sale_history"), batch, _feed_keys(spark, folder))
    return warehouse.materialize(merged, f"{_run(spark, 'scd2_merge', folder, as_of)}/sale_history")


def replay_status_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The history as if each feed file had been merged on its own arrival day.

    Merging file after file equals one merge in feed order where each line's
    load date is its file's arrival day: an unchanged line never alters the
    live version, so every line's predecessor is the same either way.  One
    pass replaces a loop of one merge per file.
    """
    lines = _lines(spark, folder).where(F.col("received_at").isNotNull())
    batch = _feed_batch(lines).withColumn("_as_of", F.to_date("received_at"))
    merged = _merge_feed(_table(spark, folder, "sale_history"), batch, _feed_keys(spark, folder))
    return warehouse.materialize(merged, f"{_run(spark, 'replay_status_history', folder)}/sale_history")


# --------------------------------------------------------------------------
# History views and checks


def current_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """The live version of every sale."""
    return _table(spark, folder, "sale_history").where(F.col("is_current")).drop("is_current")


def sales_as_of_job(spark: SparkSession, folder: str, day: dt.date = calendar.SNAPSHOT_DAY) -> DataFrame:
    """Each sale's version valid on ``day``."""
    return reports.valid_on(_table(spark, folder, "sale_history"), day).select(
        "sale_id", "customer_id", "sale_date", "amount", "status", "sale_key", "valid_from"
    )


def duplicate_legacy_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy sales stored twice or more."""
    return audits.duplicate_legacy_loads(_table(spark, folder, "sale_history"))


def one_current_version_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order keys breaking the one-current-version rule."""
    return audits.one_current_version(_table(spark, folder, "sale_history"))


def duplicate_customer_emails_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose emails collide once case and padding are ignored."""
    return audits.duplicate_customer_emails(_table(spark, folder, "customer_dim"))


def status_transition_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes per day from the history."""
    return reports.status_transitions(_table(spark, folder, "sale_history"))


# --------------------------------------------------------------------------
# Reports


def _curated(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _table(spark, folder, "customer_dim"), _table(spark, folder, "sale_history")


def top_customers_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """Weekly top customers by delivered revenue; exported as CSV."""
    customers, history = _curated(spark, folder)
    top = warehouse.materialize(
        reports.top_customers(customers, history, as_of, calendar.TOP_CUSTOMER_DAYS, calendar.TOP_K),
        f"{_run(spark, 'reports', folder, as_of)}/top_customers",
    )
    warehouse.export_csv(top.orderBy(F.desc_nulls_first("total_sales"), "customer_id"),
                         f"{_run(spark, 'reports', folder, as_of)}/top_customers_csv", single_file=True)
    return top.orderBy(F.desc_nulls_first("total_sales"), "customer_id")


def _late(spark: SparkSession, folder: str, as_of: dt.date, current_only: bool = True) -> DataFrame:
    customers, history = _curated(spark, folder)
    return reports.late_orders(customers, history, as_of, calendar.LATE_ORDER_DAYS, current_only)


def late_orders_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """Late orders of the last 30 days with contact details; exported as CSV."""
    late = _late(spark, folder, as_of)
    warehouse.export_csv(late, f"{_run(spark, 'reports', folder, as_of)}/late_orders_csv")
    return late


def late_orders_all_versions_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """Late orders counting every stored version, as older reports did."""
    return _late(spark, folder, as_of, current_only=False)


def top_late_customers_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """The ten names with the most late orders."""
    return reports.top_late_customers(_late(spark, folder, as_of), calendar.TOP_K, by="name")


def top_late_customers_by_id_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """The ten customers with the most late orders."""
    return reports.top_late_customers(_late(spark, folder, as_of), calendar.TOP_K, by="customer_id")


def late_by_state_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """Late orders per customer state."""
    return reports.late_by_state(_late(spark, folder, as_of))


def late_daily_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """Late orders per day."""
    return reports.late_daily(_late(spark, folder, as_of))


def customer_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered revenue of every customer over the whole history."""
    return reports.customer_revenue(*_curated(spark, folder))


def top_customers_all_versions_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """Top customers counting every stored version, as older reports did."""
    customers, history = _curated(spark, folder)
    return reports.top_customers(
        customers, history, as_of, calendar.TOP_CUSTOMER_DAYS, calendar.TOP_K, current_only=False
    )


def weekly_top_customers_backfill_job(
    spark: SparkSession,
    folder: str,
    first_run: dt.date = calendar.FIRST_VERSIONED_RUN,
    last_run: dt.date = calendar.LAST_RUN,
) -> DataFrame:
    """The weekly top-ten report recomputed for every past run date."""
    customers, history = _curated(spark, folder)
    return reports.weekly_top_customers_backfill(
        customers, history, first_run, last_run, calendar.TOP_CUSTOMER_DAYS, calendar.TOP_K
    )

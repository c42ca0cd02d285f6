"""Repairs of the sales tables: taking loads back, rebuilding the history, comparing layers, finding lost customers.

All of them judge raw sales by the rules of the weekly validation, but of any age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_email
from ledgerline.operators.merge import undo_merges
from ledgerline.operators.ordering import hot_keys, key_runs, last_per_key, number_within_key, shift_within_key
from ledgerline.plans import calendar, validation
from ledgerline.plans.jobs import _finish, _run, _table
from ledgerline.plans.reference_sql import _status, _strip, _title
from ledgerline.sources.warehouse import materialize


def valid_raw_sales(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """``(raw_sale_id, sale_ref, customer_id, sale_date, amount, status)`` of all valid raw sales, statuses mapped."""
    customers = validation.judge_customers(raw_customers)
    judged = validation.judge_sales(raw_sales.withColumn("email", F.lit(None).cast("string")), customers)
    return judged.where("valid").select("raw_sale_id", "sale_ref", "customer_id", "sale_date", "amount", "status")


def compare_layers(raw_sales: DataFrame, raw_customers: DataFrame, history: DataFrame) -> DataFrame:
    """Orders on which the last valid raw sale and the live version disagree, with the problem.

    ``not_in_history`` and ``not_in_raw`` name the side that lacks the order, ``status_differs`` an order that both
    have.  Either side is reduced to one row per order before they meet.
    """
    valid = valid_raw_sales(raw_sales, raw_customers).where(F.col("sale_ref").isNotNull())
    raw = last_per_key(valid, ["sale_ref"], F.col("raw_sale_id"), ["raw_sale_id", "status"]).select(
        F.col("sale_ref").cast("string").alias("sale_key"), "raw_sale_id", F.col("status").alias("raw_status")
    )
    live = history.where(F.col("is_current") & F.col("sale_key").isNotNull())
    live = last_per_key(live, ["sale_key"], F.col("sale_id"), ["sale_id", "status"]).withColumnRenamed("status", "history_status")
    problem = (
        F.when(F.col("sale_id").isNull(), "not_in_history")
        .when(F.col("raw_sale_id").isNull(), "not_in_raw")
        .when(~F.col("raw_status").eqNullSafe(F.col("history_status")), "status_differs")
    )
    both = raw.join(live, "sale_key", "full_outer").withColumn("problem", problem)
    return both.where(F.col("problem").isNotNull()).select("sale_key", "raw_sale_id", "raw_status", "sale_id", "history_status", "problem")


def recover_orphans(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """The raw sales with ``recovered``: a sale without a known customer takes the one that its order has elsewhere.

    If deliveries of the order name different customers, the last one counts.  Nothing else changes, so a second
    pass recovers nothing.
    """
    known = raw_customers.select("raw_customer_id", F.lit(True).alias("_known"))
    with_id = raw_sales.where(F.col("raw_customer_id").isNotNull()).join(known, "raw_customer_id", "left")
    without_id = raw_sales.where(F.col("raw_customer_id").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    sales = with_id.unionByName(without_id)
    # Only orders that have an orphan are looked up, so the join carries few rows.
    lost = sales.where(F.col("_known").isNull() & F.col("sale_ref").isNotNull())
    named = last_per_key(sales.where(F.col("_known") & F.col("sale_ref").isNotNull()), ["sale_ref"], F.col("raw_sale_id"), ["raw_customer_id"])
    found = lost.select("raw_sale_id", "sale_ref").join(named.withColumnRenamed("raw_customer_id", "_found"), "sale_ref").select("raw_sale_id", "_found")
    recovered = F.col("_found").isNotNull()
    return sales.join(found, "raw_sale_id", "left").select(
        "raw_sale_id", F.coalesce("_found", "raw_customer_id").alias("raw_customer_id"), "sale_ref", "sale_date", "amount", "status",
        (recovered | F.col("flag_valid")).alias("flag_valid"), recovered.alias("recovered"),
    )


def curated_owners(raw_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """``(raw_customer_id, owner)``: the curated customer with the raw customer's email, the lowest id on ties."""
    by_email = customers.groupBy(normalize_email("email").alias("email")).agg(F.min("customer_id").alias("owner"))
    return raw_customers.select("raw_customer_id", normalize_email("email").alias("email")).join(by_email, "email").drop("email")


def rebuild_history(raw_sales: DataFrame, raw_customers: DataFrame, owners: DataFrame, min_hot_rows: int | None = None) -> DataFrame:
    """Numbered status versions of every order, from all valid raw sales in the order they were staged.

    A raw sale without an order number is an order of its own.  ``owners`` is the written result of
    ``curated_owners``, so that a customer with very many sales can be split; an order with very many
    rows is cut into runs.  Sales without a curated customer stay, with a null ``customer_id``.
    """
    valid = valid_raw_sales(raw_sales, raw_customers)
    orders = valid.where(F.col("sale_ref").isNotNull())
    hot = hot_keys(raw_sales, "sale_ref", min_hot_rows)
    if hot is not None:
        orders = key_runs(orders, "sale_ref", hot, F.col("raw_sale_id"))
    changes = shift_within_key(orders, "sale_ref", ["raw_sale_id"], ["status"], "_before")
    changes = changes.where(F.col("_before").isNull() | (F.col("_before.status") != F.col("status"))).drop("_before")
    if hot is not None:
        changes = changes.checkpoint()  # the numbering and the last versions both read the changes
    versions = number_within_key(changes, "sale_ref", ["raw_sale_id"], "version")
    versions = shift_within_key(versions, "sale_ref", ["raw_sale_id"], ["version"], "_next", step=-1)
    versions = versions.withColumn("is_current", F.col("_next").isNull()).drop("_next", "_hot", "_run")
    single = valid.where(F.col("sale_ref").isNull()).withColumns({"version": F.lit(1).cast("bigint"), "is_current": F.lit(True)})
    owned = versions.unionByName(single).withColumnRenamed("customer_id", "raw_customer_id").join(owners, "raw_customer_id", "left")
    return owned.select(
        "raw_sale_id", F.col("sale_ref").cast("string").alias("sale_key"), "version", F.col("owner").alias("customer_id"),
        "sale_date", "amount", "status", "is_current",
    )


def undo_weekly_runs_job(spark: SparkSession, folder: str, day: dt.date = calendar.FIRST_BAD_RUN) -> DataFrame:
    """The sales history before all runs from ``day`` on; writes a new table."""
    run = _run(spark, "undo_weekly_runs", folder, day)
    restored = materialize(undo_merges(_table(spark, folder, "sale_history"), day), f"{run}/sale_history")
    _finish(spark, folder, run, {"sale_history": "sale_history"})
    return restored


def reconcile_sales_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that are missing in the raw sales or in the history, or have another status there."""
    return compare_layers(*(_table(spark, folder, name) for name in ("raw_sale_rows", "raw_customer_rows", "sale_history")))


def recover_orphan_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Give raw sales that lost their customer the one of another delivery; writes the table anew."""
    run = _run(spark, "recover_orphan_sales", folder)
    repaired = recover_orphans(_table(spark, folder, "raw_sale_rows"), _table(spark, folder, "raw_customer_rows"))
    repaired = materialize(repaired, f"{run}/raw_sale_rows")
    _finish(spark, folder, run, {"raw_sale_rows": "raw_sale_rows"})
    return repaired


def rebuild_sales_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The status history of every order from the raw sales alone, for when the curated one is lost; writes a new table."""
    run = _run(spark, "rebuild_sales_history", folder)
    raw_sales, raw_customers, customers = (_table(spark, folder, name) for name in ("raw_sale_rows", "raw_customer_rows", "customer_dim"))
    owners = materialize(curated_owners(raw_customers, customers), f"{run}/owners")
    return materialize(rebuild_history(raw_sales, raw_customers, owners), f"{run}/rebuilt_history")


UNDO_WEEKLY_RUNS_SQL = """
SELECT * REPLACE (CASE WHEN valid_to >= DATE '2026-03-16' THEN NULL ELSE valid_to END AS valid_to,
  coalesce(valid_to >= DATE '2026-03-16', false) OR is_current AS is_current)
FROM sale_history WHERE valid_from < DATE '2026-03-16'
"""

RECONCILE_SALES_LAYERS_SQL = f"""
WITH good AS (
  SELECT raw_customer_id FROM raw_customer_rows
  WHERE contains(lower({_strip("email")}), '@') AND {_title(_strip("coalesce(name, '')"))} <> ''
),
raw AS (
  SELECT sale_ref::VARCHAR AS sale_key, max(raw_sale_id) AS raw_sale_id, arg_max({_status("status")}, raw_sale_id) AS raw_status
  FROM raw_sale_rows SEMI JOIN good USING (raw_customer_id)
  WHERE sale_ref IS NOT NULL AND {_status("status")} IS NOT NULL AND sale_date IS NOT NULL AND amount >= 0
  GROUP BY sale_ref
),
live AS (
  SELECT sale_key, max(sale_id) AS sale_id, arg_max(status, sale_id) AS history_status
  FROM sale_history WHERE is_current AND sale_key IS NOT NULL GROUP BY sale_key
)
SELECT sale_key, raw_sale_id, raw_status, sale_id, history_status,
  CASE WHEN sale_id IS NULL THEN 'not_in_history' WHEN raw_sale_id IS NULL THEN 'not_in_raw' ELSE 'status_differs' END AS problem
FROM raw FULL JOIN live USING (sale_key) WHERE raw_status IS DISTINCT FROM history_status
"""

RECOVER_ORPHAN_SALES_SQL = """
WITH judged AS (
  SELECT s.*, c.raw_customer_id IS NULL AS orphan FROM raw_sale_rows s LEFT JOIN raw_customer_rows c USING (raw_customer_id)
),
named AS (SELECT sale_ref, arg_max(raw_customer_id, raw_sale_id) AS found FROM judged WHERE NOT orphan AND sale_ref IS NOT NULL GROUP BY sale_ref)
SELECT raw_sale_id, CASE WHEN orphan AND found IS NOT NULL THEN found ELSE raw_customer_id END AS raw_customer_id, sale_ref, sale_date,
  amount, status, flag_valid OR (orphan AND found IS NOT NULL) AS flag_valid, orphan AND found IS NOT NULL AS recovered
FROM judged LEFT JOIN named USING (sale_ref)
"""

REBUILD_SALES_HISTORY_SQL = f"""
WITH good AS (
  SELECT raw_customer_id, lower({_strip("email")}) AS email FROM raw_customer_rows
  WHERE contains(lower({_strip("email")}), '@') AND {_title(_strip("coalesce(name, '')"))} <> ''
),
owners AS (SELECT lower({_strip("email")}) AS email, min(customer_id) AS customer_id FROM customer_dim GROUP BY 1),
valid AS (
  SELECT raw_sale_id, sale_ref, CASE WHEN sale_ref IS NULL THEN raw_sale_id END AS own, email, sale_date, amount, {_status("status")} AS mapped
  FROM raw_sale_rows JOIN good USING (raw_customer_id) WHERE {_status("status")} IS NOT NULL AND sale_date IS NOT NULL AND amount >= 0
),
changes AS (SELECT * FROM valid QUALIFY mapped IS DISTINCT FROM lag(mapped) OVER (PARTITION BY sale_ref, own ORDER BY raw_sale_id))
SELECT raw_sale_id, sale_ref::VARCHAR AS sale_key, row_number() OVER w AS version, customer_id, sale_date, amount, mapped AS status,
  lead(raw_sale_id) OVER w IS NULL AS is_current
FROM changes LEFT JOIN owners USING (email) WINDOW w AS (PARTITION BY sale_ref, own ORDER BY raw_sale_id)
"""

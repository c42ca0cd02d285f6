"""Report tables over curated customers and the type-2 sales history.

Look-back windows are inclusive and open-ended: ``days`` back from midnight
of ``as_of`` with no upper bound, so a seven-day window covers eight dates.
By default only the live version of each sale counts; ``current_only=False``
counts every stored version, as older reports did.

Sales are aggregated per customer before the join with customers, so the
join moves one row per customer instead of one per sale and a hot customer
never skews it.  Customer ids are unique in the customer table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.status import DELIVERED, LATE
from ledgerline.operators.ordering import hot_keys, key_runs, shift_within_key

MONEY_TOTAL = "decimal(28,2)"


def window_start(as_of: dt.date, days: int) -> Column:
    """Midnight ``days`` before ``as_of``."""
    return F.date_sub(F.lit(as_of), days)


def sales_in_window(
    history: DataFrame, as_of: dt.date, days: int, status: str, current_only: bool = True
) -> DataFrame:
    """Sales with exactly ``status`` dated on or after ``as_of - days``."""
    cond = (F.col("status") == status) & (F.col("sale_date") >= window_start(as_of, days))
    if current_only:
        cond = cond & F.col("is_current")
    return history.where(cond)


def revenue_by_customer(sales: DataFrame, customers: DataFrame, group_extra: list[str] | None = None) -> DataFrame:
    """Per customer (and ``group_extra``): summed amount and count of sales, with the name."""
    extra = group_extra or []
    per_customer = sales.groupBy(*extra, "customer_id").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("total_sales"),
        F.count("sale_id").alias("purchase_count"),
    )
    return per_customer.join(customers.select("customer_id", "name"), "customer_id", "inner").select(
        *extra, "customer_id", "name", "total_sales", "purchase_count"
    )


def top_customers(
    customers: DataFrame,
    history: DataFrame,
    as_of: dt.date,
    days: int = 7,
    k: int = 10,
    current_only: bool = True,
) -> DataFrame:
    """The ``k`` customers with the most delivered revenue in the window.

    Ordered by total descending with a null total first, then customer id.
    """
    sales = sales_in_window(history, as_of, days, DELIVERED, current_only)
    revenue = revenue_by_customer(sales, customers)
    return revenue.orderBy(F.desc_nulls_first("total_sales"), F.asc("customer_id")).limit(k)


def customer_revenue(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Delivered revenue and purchase count of every customer over the whole history."""
    sales = history.where(F.col("is_current") & (F.col("status") == DELIVERED))
    return revenue_by_customer(sales, customers)


def late_orders(
    customers: DataFrame,
    history: DataFrame,
    as_of: dt.date,
    days: int = 30,
    current_only: bool = True,
) -> DataFrame:
    """Late sales in the window with the customer's name, email and state.

    Ordered by customer ascending, then newest date first, then sale id.
    """
    sales = sales_in_window(history, as_of, days, LATE, current_only)
    joined = sales.join(customers.select("customer_id", "name", "email", "state"), "customer_id", "inner")
    return joined.select("customer_id", "name", "sale_id", "sale_date", "email", "state", "status").orderBy(
        F.asc("customer_id"), F.desc("sale_date"), F.asc("sale_id")
    )


def top_late_customers(late: DataFrame, k: int = 10, by: str = "name") -> DataFrame:
    """The ``k`` most frequent non-null values of ``by`` among late orders.

    By name, namesakes merge into one row; ``by='customer_id'`` counts per
    customer.  Ties go to the smaller value.
    """
    counts = late.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("late_count"))
    return counts.orderBy(F.desc("late_count"), F.asc(by)).limit(k)


def late_by_state(late: DataFrame) -> DataFrame:
    """Late orders per non-null state, most first, then by state."""
    counts = late.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("late_count"))
    return counts.orderBy(F.desc("late_count"), F.asc("state"))


def late_daily(late: DataFrame) -> DataFrame:
    """Late orders per sale date, counting rows with a customer id; ascending dates."""
    return late.groupBy("sale_date").agg(F.count("customer_id").alias("late_count")).orderBy("sale_date")


def valid_on(history: DataFrame, day: Column | dt.date) -> DataFrame:
    """Versions valid on ``day``: ``valid_from <= day < valid_to`` (open end when null)."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    return history.where(
        (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    )


def weekly_top_customers_backfill(
    customers: DataFrame,
    history: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    days: int = 7,
    k: int = 10,
) -> DataFrame:
    """The top-``k`` report recomputed for every weekly run date in a range.

    For run date ``d`` a version counts when it was valid on ``d`` and dated
    on or after ``d - days``.  Rather than joining every version with every
    run date, each version lists the run dates it counts for (a short
    sequence: from its start up to its end and its date plus ``days``) and is
    exploded into them.  The per-date ranking keeps only ``k`` rows per run
    date before the shuffle.
    """
    start = F.lit(first_run)
    end = F.lit(last_run)
    lo = F.greatest(F.col("valid_from"), start)
    hi = F.least(
        F.coalesce(F.date_sub(F.col("valid_to"), 1), end),
        F.date_add(F.col("sale_date"), days),
        end,
    )
    first_date = F.date_add(start, (F.ceil(F.datediff(lo, start) / 7) * 7).cast("int"))
    runs = F.when(
        first_date <= hi, F.sequence(first_date, hi, F.make_interval(F.lit(0), F.lit(0), F.lit(1)))
    )
    delivered = history.where(F.col("status") == DELIVERED).select(
        "customer_id", "sale_id", "amount", F.explode(runs).alias("as_of")
    )
    revenue = revenue_by_customer(delivered, customers, ["as_of"])
    rank = F.row_number().over(
        Window.partitionBy("as_of").orderBy(F.desc_nulls_first("total_sales"), F.asc("customer_id"))
    )
    ranked = revenue.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("as_of", F.col("rank").cast("int"), "customer_id", "name", "total_sales", "purchase_count")


def status_transitions(history: DataFrame) -> DataFrame:
    """Status changes per day: each keyed version after the first is one transition.

    Versions of an order follow ``(valid_from, sale_id)``; the previous one
    is found per order key with ``shift_within_key``, so an order with a
    very long history is split over several tasks.
    """
    keyed = history.where(F.col("sale_key").isNotNull())
    days = F.greatest(F.coalesce(F.unix_date(F.col("valid_from")) + F.lit(1 << 20), F.lit(0)), F.lit(0))
    ids = F.least(F.greatest(F.coalesce(F.col("sale_id"), F.lit(0)), F.lit(0)), F.lit((1 << 41) - 1))
    position = F.shiftleft(days.cast("bigint"), 41).bitwiseOR(ids.cast("bigint"))
    hot = hot_keys(keyed, "sale_key")
    versions = keyed if hot is None else key_runs(keyed, "sale_key", hot, position)
    steps = shift_within_key(versions, "sale_key", ["valid_from", "sale_id"], ["status"], "_prev").where(
        F.col("_prev").isNotNull()
    )
    steps = steps.select(
        F.col("valid_from").alias("change_date"),
        F.col("_prev.status").alias("from_status"),
        F.col("status").alias("to_status"),
    )
    return steps.groupBy("change_date", "from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))

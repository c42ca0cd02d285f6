"""Extra weekly indicators over the curated tables.

* ``late_rate_by_state``: of the live orders dated in the look-back window,
  how many are late, per customer state; the ratio behind the late-orders
  chart, which shows only counts.
* ``status_dwell_days``: how long sales stay in each status before it
  changes, from the closed versions of the type-2 history.
* ``monthly_sales``: delivered revenue, purchases and buyers per month, by
  state and for the whole country, beside the revenue of the month before.
* ``customer_cohorts``: of the customers who first bought in a month, how
  many buy again in each later month, and for how much.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.status import DELIVERED, LATE
from ledgerline.operators.reports import MONEY_TOTAL, window_start
from ledgerline.plans import calendar
from ledgerline.sources.tables import read_table


def late_rate_by_state(customers: DataFrame, history: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per non-null customer state: live orders dated on or after ``as_of - days``, late ones, late share.

    Orders are counted per customer first, so the join with customers moves
    one row per customer.
    """
    recent = history.where(F.col("is_current") & (F.col("sale_date") >= window_start(as_of, days)))
    per_customer = recent.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == LATE).alias("late_orders"),
    )
    with_state = per_customer.join(customers.select("customer_id", "state"), "customer_id", "inner")
    per_state = with_state.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("late_orders").cast("bigint").alias("late_orders"),
    )
    return per_state.withColumn("late_rate", F.round(F.col("late_orders") / F.col("orders"), 6))


def status_dwell_days(history: DataFrame) -> DataFrame:
    """Per status: closed keyed versions, and their average and longest length in days.

    A version closed on the day it opened (two changes in one load) counts
    with zero days.
    """
    closed = history.where(F.col("sale_key").isNotNull() & F.col("valid_to").isNotNull())
    days = F.datediff("valid_to", "valid_from")
    return closed.groupBy("status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.round(F.avg(days), 6).alias("avg_days"),
        F.max(days).alias("max_days"),
    )


def _bought_by_month(history: DataFrame) -> DataFrame:
    """``(customer_id, month, total, purchases)``: each customer's live delivered sales, one row a month."""
    delivered = history.where(F.col("is_current") & (F.col("status") == DELIVERED))
    return delivered.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("purchases")
    )


def monthly_sales(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Delivered sales per month and state (``level`` state) and per month (``level`` country, no state).

    ``previous_sales`` is the total of the calendar month before, 0 without one.  Customers without a state count
    as one state.  Sales are summed per customer before the join, so buyers are counted without a distinct.
    """
    placed = _bought_by_month(history).join(customers.select("customer_id", "state"), "customer_id")
    totals = placed.groupingSets([["month", "state"], ["month"]], "month", "state").agg(
        F.when(F.grouping("state") == 1, "country").otherwise("state").alias("level"),
        F.sum("total").cast(MONEY_TOTAL).alias("total_sales"),
        F.sum("purchases").alias("purchase_count"),
        F.count(F.lit(1)).alias("customer_count"),
    )
    before = F.lag(F.struct("month", "total_sales")).over(Window.partitionBy("level", "state").orderBy("month"))
    previous = F.when(F.col("_before.month") == F.add_months("month", -1), F.col("_before.total_sales"))
    return totals.withColumn("_before", before).select(
        "level", "month", "state", "total_sales", "purchase_count", "customer_count",
        F.coalesce(previous, F.lit(0)).cast(MONEY_TOTAL).alias("previous_sales"),
    )


def customer_cohorts(history: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: buyers, their share of the cohort, and what they spent.

    Windows see one row for each customer and month, or for each cohort and month, never single sales.
    """
    first = F.min("month").over(Window.partitionBy("customer_id"))
    bought = _bought_by_month(history).withColumn("cohort_month", first)
    months = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cohorts = bought.groupBy("cohort_month", months).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total").cast(MONEY_TOTAL).alias("total_sales")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "total_sales",
    )


def late_rate_by_state_job(spark: SparkSession, folder: str, as_of: dt.date = calendar.LAST_RUN) -> DataFrame:
    """Late share of the last 30 days' live orders per customer state."""
    return late_rate_by_state(
        read_table(spark, folder, "customer_dim"), read_table(spark, folder, "sale_history"), as_of,
        calendar.LATE_ORDER_DAYS,
    )


def status_dwell_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time sales spend in each status before it changes."""
    return status_dwell_days(read_table(spark, folder, "sale_history"))


def monthly_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered sales per month, by state and for the country."""
    return monthly_sales(read_table(spark, folder, "customer_dim"), read_table(spark, folder, "sale_history"))


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer retention by month of first purchase."""
    return customer_cohorts(read_table(spark, folder, "sale_history"))


LATE_RATE_BY_STATE_SQL = """
WITH recent AS (
  SELECT customer_id, count(*) AS orders, count_if(status = 'atrasado') AS late_orders
  FROM sale_history WHERE is_current AND sale_date >= DATE '2026-03-30' - INTERVAL 30 DAY
  GROUP BY customer_id
)
SELECT c.state, sum(r.orders)::BIGINT AS orders, sum(r.late_orders)::BIGINT AS late_orders,
  round(sum(r.late_orders) / sum(r.orders), 6) AS late_rate
FROM recent r JOIN customer_dim c ON r.customer_id = c.customer_id
WHERE c.state IS NOT NULL GROUP BY c.state
"""

STATUS_DWELL_DAYS_SQL = """
SELECT status, count(*)::BIGINT AS versions, round(avg(date_diff('day', valid_from, valid_to)), 6) AS avg_days,
  CAST(max(date_diff('day', valid_from, valid_to)) AS INTEGER) AS max_days
FROM sale_history WHERE sale_key IS NOT NULL AND valid_to IS NOT NULL GROUP BY status
"""

MONTHLY_SALES_REPORT_SQL = """
WITH sales AS (
  SELECT date_trunc('month', sale_date)::DATE AS month, state, customer_id, amount
  FROM sale_history JOIN customer_dim USING (customer_id) WHERE is_current AND status = 'entregue'
),
totals AS (
  SELECT CASE WHEN grouping(state) = 1 THEN 'country' ELSE 'state' END AS level, month, state,
    sum(amount)::DECIMAL(28,2) AS total_sales, count(*)::BIGINT AS purchase_count, count(DISTINCT customer_id)::BIGINT AS customer_count
  FROM sales GROUP BY GROUPING SETS ((month, state), (month))
)
SELECT t.*, coalesce(p.total_sales, 0)::DECIMAL(28,2) AS previous_sales
FROM totals t LEFT JOIN totals p
  ON p.level = t.level AND p.state IS NOT DISTINCT FROM t.state AND p.month = t.month - INTERVAL 1 MONTH
"""

CUSTOMER_COHORTS_SQL = """
WITH sales AS (SELECT customer_id, date_trunc('month', sale_date)::DATE AS month, amount FROM sale_history WHERE is_current AND status = 'entregue'),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(DISTINCT customer_id)::BIGINT AS customers,
  cohort_size, count(DISTINCT customer_id) / cohort_size AS retention, sum(amount)::DECIMAL(28,2) AS total_sales
FROM sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

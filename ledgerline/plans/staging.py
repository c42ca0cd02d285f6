"""Staging: the feed into the raw customer and raw sale tables.

The raw layer keeps every delivery, incomplete ones included, flagged rather
than dropped.  Customers are matched across feed lines by exact email text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import local_timestamp, parse_amount, parse_date
from ledgerline.functions.rules import email_present
from ledgerline.functions.text import state_code, strip_text
from ledgerline.operators.merge import upsert_last_wins
from ledgerline.operators.ordering import dense_ids, dense_ids_by_place, line_bucket, max_id
from ledgerline.schemas import RAW_CUSTOMER_COLUMNS
from ledgerline.sources.feed import feed_position, position_line, with_first_file

CUSTOMER_TUPLE = ["name", "email", "city", "state"]
EXTRACT_COLUMNS = [
    "raw_customer_id",
    "name",
    "email",
    "city",
    "state",
    "raw_sale_id",
    "sale_ref",
    "sale_date",
    "amount",
    "status",
]


def position_buckets(pos: str = "_pos") -> list[Column]:
    """Ordered, bounded buckets of feed positions, for dense ids: 2^20 positions each."""
    return [line_bucket(F.col(pos))]


def position_order(pos: str = "_pos") -> list[Column]:
    return [F.col(pos)]


def raw_customer_candidates(lines: DataFrame, files: DataFrame | None = None, each_file: bool = False) -> DataFrame:
    """Distinct raw customer tuples of the feed, each at its first position.

    Tuples compare exactly, nulls equal to nulls.  ``state`` is then stripped
    and cut to two characters (so candidates may share one) and ``flag_valid``
    tells whether an email is present.  ``_pos`` keeps the first position.
    ``files`` is the feed's file order table, used to name the first file.  With
    ``each_file`` every file has its own candidates, as if it were the whole feed.
    """
    firsts = lines.groupBy(*CUSTOMER_TUPLE, *(["feed_file"] if each_file else [])).agg(F.min(feed_position()).alias("_pos"))
    firsts = with_first_file(firsts, lines, "_pos", files=files)
    return firsts.select(
        "name",
        "email",
        "city",
        state_code("state").alias("state"),
        email_present("email").alias("flag_valid"),
        "first_file",
        position_line("_pos").alias("first_line"),
        "_pos",
    )


def assign_customer_ids(candidates: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Fresh dense ids for staged customers not yet in the raw table.

    A candidate needs an id when its email is null, or when it is the first
    candidate of an email no raw customer holds (exact text).  Ids continue
    from the largest existing id in first-position order; old ids never change.
    """
    keyed = candidates.where(F.col("email").isNotNull())
    first_of_email = keyed.groupBy("email").agg(F.min("_pos").alias("_pos"))
    unseen = first_of_email.join(raw_customers.select("email").where(F.col("email").isNotNull()), "email", "left_anti")
    needing = keyed.join(unseen, ["email", "_pos"], "left_semi").unionByName(candidates.where(F.col("email").isNull()))
    numbered = dense_ids(needing, "raw_customer_id", max_id(raw_customers, "raw_customer_id"), position_buckets(), position_order())
    return numbered.select("raw_customer_id", *CUSTOMER_TUPLE, "first_file", "first_line", "_pos")


def upsert_raw_customers(raw_customers: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert of candidate tuples into the raw customers on exact email.

    The last tuple per email wins: a stored row keeps its id and takes the
    tuple's name, city, state and flag, nulls included; an unknown email adds
    one row.  Each null-email tuple adds its own row.  Blank and ``NaN``
    emails are ordinary values.  Returns ``(updated_table, added_rows)``.
    """
    return upsert_last_wins(
        raw_customers.select(*RAW_CUSTOMER_COLUMNS),
        candidates.select(*CUSTOMER_TUPLE, "flag_valid", "_pos"),
        key="email",
        order=F.col("_pos"),
        value_columns=["name", "city", "state", "flag_valid"],
        id_col="raw_customer_id",
        id_buckets=position_buckets("_first"),
        id_order=position_order("_first"),
    )


def link_emails(lines: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Each line's raw customer by exact email; null for a null or blank email or a miss.

    Lines without a usable email skip the join, so they never pile up in the
    partition of the null key; the hot email of a wholesale buyer is split by
    adaptive skew-join handling.
    """
    usable = F.coalesce(F.length(strip_text("email")) > 0, F.lit(False))
    by_email = raw_customers.where(F.col("email").isNotNull()).select("email", "raw_customer_id")
    linked = lines.where(usable).join(by_email, "email", "left")
    unlinked = lines.where(~usable).withColumn("raw_customer_id", F.lit(None).cast("bigint"))
    return linked.unionByName(unlinked).withColumn("flag_valid", F.col("raw_customer_id").isNotNull())


def _emails_are_unique(raw_customers: DataFrame) -> bool:
    held = raw_customers.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_rows"))
    return held.where("_rows > 1").isEmpty()


def stage_raw_sales(lines: DataFrame, raw_customers: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """One new raw sale per feed line, repeated lines included.

    Dates and amounts are parsed leniently (null when unreadable); the status
    stays raw text.  ``raw_sale_id`` continues from the largest stored id,
    ascending in feed order.
    """
    rows = lines.select(
        feed_position().alias("_pos"),
        "feed_file",
        "line_no",
        "email",
        "sale_ref",
        parse_date("sale_date").alias("sale_date"),
        parse_amount("amount").alias("amount"),
        "status",
    )
    start = max_id(raw_sales, "raw_sale_id")
    if _emails_are_unique(raw_customers):
        # Each line stays one row, so lines are numbered where they are and only shuffled to find their customer.
        numbered = link_emails(dense_ids_by_place(rows, "raw_sale_id", start, "_pos").drop("_pos"), raw_customers)
    else:
        numbered = dense_ids(link_emails(rows, raw_customers), "raw_sale_id", start, position_buckets(), position_order())
    return numbered.select(
        "raw_sale_id",
        "feed_file",
        "line_no",
        "raw_customer_id",
        "sale_ref",
        "sale_date",
        "amount",
        "status",
        "flag_valid",
    )


def since_instant(now: dt.datetime, days: int) -> Column:
    """The cut-off instant ``now - days``, time of day included."""
    return local_timestamp(now) - F.make_dt_interval(F.lit(days))


def first_day_since(now: dt.datetime, days: int) -> dt.date:
    """The first date whose midnight is at or after ``now - days``.

    Comparing a date column with this date is the same test as comparing its
    midnight with the cut-off instant, and, unlike the latter, reaches the
    Parquet scan as a pushed filter that skips whole row groups.
    """
    cutoff = now - dt.timedelta(days=days)
    day = cutoff.date()
    return day if cutoff == dt.datetime.combine(day, dt.time()) else day + dt.timedelta(days=1)


def recent_extract(raw_sales: DataFrame, raw_customers: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Raw sales dated, at midnight, at or after ``now - days``, with their raw customer.

    Later dates are kept and null dates dropped.  Customer fields are null
    when the sale has no raw customer id or an unknown one.  The date filter
    reaches the Parquet scan; sales without a customer id skip the join.
    """
    recent = raw_sales.where(F.col("sale_date") >= F.lit(first_day_since(now, days)))
    customers = raw_customers.select("raw_customer_id", *CUSTOMER_TUPLE)
    with_id = recent.where(F.col("raw_customer_id").isNotNull()).join(customers, "raw_customer_id", "left")
    without_id = recent.where(F.col("raw_customer_id").isNull())
    return with_id.unionByName(without_id, allowMissingColumns=True).select(*EXTRACT_COLUMNS)


RAW_SALE_STORED = ["raw_sale_id", "raw_customer_id", "sale_ref", "sale_date", "amount", "status", "flag_valid"]


def rows_to_load(stored: DataFrame, appended: DataFrame, raw_customers: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """The recent raw sales that a run loads after earlier runs have loaded theirs.

    All ``appended`` rows count, and a ``stored`` one only if no later raw sale,
    of any date, has its order number: an older status never comes back.  Rows
    without an order number are orders of their own.
    """
    since = F.col("sale_date") >= F.lit(first_day_since(now, days))
    stored, appended = (sales.select(*RAW_SALE_STORED) for sales in (stored, appended))
    every = stored.unionByName(appended).where(F.col("sale_ref").isNotNull())
    last = every.groupBy("sale_ref").agg(F.max("raw_sale_id").alias("raw_sale_id"))
    recent = stored.where(since)
    latest = recent.where(F.col("sale_ref").isNotNull()).join(last, ["sale_ref", "raw_sale_id"], "left_semi")
    unkeyed = recent.where(F.col("sale_ref").isNull())
    return recent_extract(appended.unionByName(latest).unionByName(unkeyed), raw_customers, now, days)


def missing_customer_sales(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Staged sales with no usable raw customer, with the reason.

    ``no_customer_id`` when the id is null, ``unknown_customer`` when no raw
    customer has it.
    """
    no_id = raw_sales.where(F.col("raw_customer_id").isNull()).withColumn("reason", F.lit("no_customer_id"))
    unknown = (
        raw_sales.where(F.col("raw_customer_id").isNotNull())
        .join(raw_customers.select("raw_customer_id"), "raw_customer_id", "left_anti")
        .withColumn("reason", F.lit("unknown_customer"))
    )
    cols = ["raw_sale_id", "raw_customer_id", "sale_ref", "sale_date", "amount", "status", "reason"]
    return no_id.select(*cols).unionByName(unknown.select(*cols))


__all__ = [
    "assign_customer_ids",
    "link_emails",
    "missing_customer_sales",
    "raw_customer_candidates",
    "recent_extract",
    "stage_raw_sales",
    "upsert_raw_customers",
]

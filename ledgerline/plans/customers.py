"""Customers over time: who is stored twice, merging them, where each has lived, and erasing those who left.

Emails that are equal after strip and lower-case belong to one customer; an
email that is missing, blank or ``nan`` says nothing about who someone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.rules import email_present
from ledgerline.functions.text import normalize_email, strip_text
from ledgerline.operators.components import components
from ledgerline.operators.ordering import hot_keys, key_runs, number_within_key, shift_within_key
from ledgerline.operators.reports import MONEY_TOTAL
from ledgerline.plans import calendar
from ledgerline.plans.jobs import _finish, _lines, _run, _table
from ledgerline.plans.reference_sql import _LINES, _present, _strip
from ledgerline.plans.validation import UNKNOWN_CITY
from ledgerline.sources.warehouse import materialize


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``(customer_id, name, email, kept_id)`` of every customer who shares an email with another.

    ``email`` is stripped and lower-cased, ``kept_id`` the lowest id that holds it.
    """
    known = customers.where(email_present("email")).select("customer_id", "name", normalize_email("email").alias("email"))
    shared = known.groupBy("email").agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("holders"))
    return known.join(shared.where("holders > 1").drop("holders"), "email").select("customer_id", "name", "email", "kept_id")


def merge_customers(customers: DataFrame, history: DataFrame, duplicates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with each group of duplicates merged into its kept customer.

    ``duplicates`` is the written result of ``duplicate_customers``: a plain small table, so that a
    customer with very many sales can be split.  All versions move, closed ones too; sales of customers who
    are not stored stay as they are.  Merging the result again changes nothing.
    """
    removed = duplicates.where("customer_id <> kept_id").select("customer_id", "kept_id")
    moved = history.join(removed, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    return customers.join(removed, "customer_id", "left_anti").select(*customers.columns), moved.select(*history.columns)


def merge_candidates(duplicates: DataFrame, history: DataFrame) -> DataFrame:
    """Every duplicate customer with the number and amount of their current sales, 0 without any."""
    sales = history.where("is_current").groupBy("customer_id").agg(F.count(F.lit(1)).alias("sale_count"), F.sum("amount").alias("total_amount"))
    listed = duplicates.join(sales, "customer_id", "left")
    return listed.select(
        "customer_id", "email", "name", F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
        F.coalesce("total_amount", F.lit(0)).cast(MONEY_TOTAL).alias("total_amount"),
    )


def city_history(lines: DataFrame, min_hot_rows: int | None = None) -> DataFrame:
    """Type-2 history of each customer's city: a version for every line that names another city than the one before.

    Cities compare without case and padding and are stored as first written; lines without a usable email or city say
    nothing.  A buyer with very many lines is cut into runs of positions, which never changes the result.
    """
    city = F.lower(strip_text("city"))
    named = lines.where(email_present("email") & ~F.coalesce(city.isin("", UNKNOWN_CITY.lower()), F.lit(True)))
    places = named.select(
        normalize_email("email").alias("email"), "_pos", strip_text("city").alias("city"), city.alias("_city"),
        F.to_date("received_at").alias("valid_from"),
    )
    hot = hot_keys(places, "email", min_hot_rows)
    if hot is not None:
        places = key_runs(places, "email", hot, F.col("_pos"))
    moves = shift_within_key(places, "email", ["_pos"], ["_city"], "_before")
    moves = moves.where(F.col("_before").isNull() | (F.col("_before._city") != F.col("_city"))).drop("_before")
    if hot is not None:
        moves = moves.checkpoint()  # the numbering and the version ends both read the moves
    versions = number_within_key(moves, "email", ["_pos"], "version")
    versions = shift_within_key(versions, "email", ["_pos"], ["valid_from"], "_next", step=-1)
    return versions.select(
        "email", "version", "city", "valid_from", F.col("_next.valid_from").alias("valid_to"), F.col("_next").isNull().alias("is_current")
    )


def unify_people(records: DataFrame) -> DataFrame:
    """``(kind, identifier, person_id)`` of every customer number and email in ``records (number, email)``.

    A number and an email on one record belong to one person, and so does everything that a chain of records
    joins.  ``person_id`` is the person's lowest number; an email that never stands beside a number has none.
    Each email links its numbers to the lowest of them, so a shared email adds one link a number, not one a pair.
    """
    email = F.when(email_present("email"), normalize_email("email")).alias("email")
    records = records.select("number", email).distinct().checkpoint()
    together = records.where(F.col("number").isNotNull() & F.col("email").isNotNull())
    lowest = together.groupBy("email").agg(F.min("number").alias("lowest")).checkpoint()
    links = together.join(lowest, "email").where("number <> lowest").select(F.col("number").alias("a"), F.col("lowest").alias("b"))
    people = components(links)
    numbers = records.where(F.col("number").isNotNull()).select("number").distinct().join(people, F.col("number") == F.col("node"), "left")
    emails = records.where(F.col("email").isNotNull()).select("email").distinct().join(lowest, "email", "left")
    emails = emails.join(people, F.col("lowest") == F.col("node"), "left")
    return numbers.select(
        F.lit("number").alias("kind"), F.col("number").cast("string").alias("identifier"), F.coalesce("label", "number").alias("person_id")
    ).unionByName(emails.select(F.lit("email").alias("kind"), F.col("email").alias("identifier"), F.coalesce("label", "lowest").alias("person_id")))


def judge_activity(customers: DataFrame, history: DataFrame, day: dt.date) -> DataFrame:
    """The customers with ``person``, their usable email, and ``active``: they have a sale dated ``day`` or later."""
    buyers = history.where(F.col("sale_date") >= F.lit(day)).select("customer_id").distinct().withColumn("_bought", F.lit(True))
    person = F.when(email_present("email"), normalize_email("email"))
    judged = customers.withColumn("person", person).join(buyers, "customer_id", "left")
    return judged.withColumn("active", F.col("_bought").isNotNull()).drop("_bought")


def erase_customers(judged: DataFrame, active_people: DataFrame) -> DataFrame:
    """All customers with ``erased``; name, email and city go where neither they nor one with their email is active.

    The state stays, so that counts by state remain right.  ``judged`` is the result of ``judge_activity`` and
    ``active_people`` the distinct ``person`` of its active rows, both written tables.
    """
    found = judged.join(active_people.withColumn("_known", F.lit(True)), "person", "left")
    erased = ~F.col("active") & F.col("_known").isNull()
    kept = {c: F.when(~erased, F.col(c)).alias(c) for c in ("name", "email", "city")}
    return found.select("customer_id", kept["name"], kept["email"], kept["city"], "state", erased.alias("erased"))


def erase_raw_customers(raw_customers: DataFrame, erased_people: DataFrame) -> DataFrame:
    """The raw customers without name, email and city where the email is one of ``erased_people (person)``."""
    found = raw_customers.withColumn("person", normalize_email("email")).join(erased_people.withColumn("_gone", F.lit(True)), "person", "left")
    gone = F.col("_gone").isNotNull()
    hidden = {c: F.when(~gone, F.col(c)) for c in ("name", "email", "city")} | {"flag_valid": F.col("flag_valid") & ~gone}
    return found.withColumns(hidden).select(*raw_customers.columns)


def _duplicates(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    run = _run(spark, "merge_customers", folder)
    return materialize(duplicate_customers(_table(spark, folder, "customer_dim")), f"{run}/duplicates"), run


def customer_merge_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who share an email, with the current sales each would bring, to plan a merge."""
    return merge_candidates(_duplicates(spark, folder)[0], _table(spark, folder, "sale_history"))


def merge_duplicate_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge customers who share an email; writes both tables and returns the sales history."""
    duplicates, run = _duplicates(spark, folder)
    customers, history = merge_customers(_table(spark, folder, "customer_dim"), _table(spark, folder, "sale_history"), duplicates)
    materialize(customers, f"{run}/customer_dim")
    history = materialize(history, f"{run}/sale_history")
    _finish(spark, folder, run, {"customer_dim": "customer_dim", "sale_history": "sale_history"})
    return history


def customer_city_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each customer of the feed has lived, move by move."""
    return city_history(_lines(spark, folder))


def unify_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer numbers and emails of the feed and the customer table belong to one person."""
    lines = _table(spark, folder, "feed_rows", optional=True).select(F.col("customer_ref").alias("number"), "email")
    return unify_people(lines.unionByName(_table(spark, folder, "customer_dim").select(F.col("customer_id").alias("number"), "email")))


def erase_inactive_customers_job(spark: SparkSession, folder: str, day: dt.date = calendar.LAST_ACTIVE_DAY) -> DataFrame:
    """Erase who bought nothing since ``day`` from both customer tables; sales stay.  Returns all customers."""
    run = _run(spark, "erase_inactive_customers", folder, day)
    judged = materialize(judge_activity(_table(spark, folder, "customer_dim"), _table(spark, folder, "sale_history"), day), f"{run}/judged")
    active = materialize(judged.where("active and person is not null").select("person").distinct(), f"{run}/active_people")
    customers = materialize(erase_customers(judged, active), f"{run}/customer_dim")
    gone = judged.where("person is not null").join(active, "person", "left_anti").select("person").distinct()
    gone = materialize(gone, f"{run}/erased_people")
    materialize(erase_raw_customers(_table(spark, folder, "raw_customer_rows"), gone), f"{run}/raw_customer_rows")
    _finish(spark, folder, run, {"customer_dim": "customer_dim", "raw_customer_rows": "raw_customer_rows"})
    return customers


_DUPLICATES = f"""
known AS (SELECT *, lower({_strip("email")}) AS key FROM customer_dim WHERE {_present("email")}),
shared AS (SELECT key, min(customer_id) AS kept_id FROM known GROUP BY key HAVING count(*) > 1),
duplicates AS (SELECT customer_id, name, key AS email, kept_id FROM known JOIN shared USING (key))"""

CUSTOMER_MERGE_CANDIDATES_SQL = f"""
WITH {_DUPLICATES}
SELECT d.customer_id, d.email, d.name, count(s.sale_id)::BIGINT AS sale_count, coalesce(sum(s.amount), 0)::DECIMAL(28,2) AS total_amount
FROM duplicates d LEFT JOIN sale_history s ON s.customer_id = d.customer_id AND s.is_current
GROUP BY ALL
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH {_DUPLICATES}
SELECT sale_id, coalesce(kept_id, customer_id) AS customer_id, sale_date, amount, status, sale_key, valid_from, valid_to, is_current
FROM sale_history LEFT JOIN (SELECT customer_id, kept_id FROM duplicates) USING (customer_id)
"""

CUSTOMER_CITY_HISTORY_SQL = f"""
WITH {_LINES},
places AS (
  SELECT lower({_strip("email")}) AS email, {_strip("city")} AS city, lower({_strip("city")}) AS same, _at, feed_file, line_no, received_at
  FROM lines WHERE {_present("email")} AND lower({_strip("city")}) NOT IN ('', 'desconhecido')
),
moves AS (SELECT * FROM places QUALIFY same IS DISTINCT FROM lag(same) OVER (PARTITION BY email ORDER BY _at, feed_file, line_no))
SELECT email, row_number() OVER w AS version, city, received_at::DATE AS valid_from, lead(received_at::DATE) OVER w AS valid_to,
  lead(line_no) OVER w IS NULL AS is_current
FROM moves WINDOW w AS (PARTITION BY email ORDER BY _at, feed_file, line_no)
"""

ERASE_INACTIVE_CUSTOMERS_SQL = f"""
WITH judged AS (
  SELECT *, CASE WHEN {_present("email")} THEN lower({_strip("email")}) END AS person,
    customer_id IN (SELECT customer_id FROM sale_history WHERE sale_date >= DATE '2025-10-01') AS active
  FROM customer_dim
),
final AS (SELECT *, NOT bool_or(active) OVER (PARTITION BY person, CASE WHEN person IS NULL THEN customer_id END) AS erased FROM judged)
SELECT customer_id, CASE WHEN NOT erased THEN name END AS name, CASE WHEN NOT erased THEN email END AS email,
  CASE WHEN NOT erased THEN city END AS city, state, erased
FROM final
"""

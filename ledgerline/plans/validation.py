"""Cleaning and validation of a staged extract.

Two alternative modes over the same extract, never chained:

* lenient cleaning fills defaults and flags incomplete sales, dropping only
  sales without a customer;
* strict validation normalises fields and splits customers and sales into
  valid and rejected rows, each rejected row listing its reasons.

Valid plus rejected is always the whole input: every rule folds null into
false, so no row falls out of both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rules import email_has_at, reasons
from ledgerline.functions.status import UNKNOWN, map_status
from ledgerline.functions.text import normalize_email, state_code, strip_text, title_case
from ledgerline.operators.ordering import first_per_key
from ledgerline.sources.tables import require_nonempty

# Fill-in values of lenient cleaning; data values of the shop, in Portuguese.
UNKNOWN_NAME = "Nome Desconhecido"
PLACEHOLDER_EMAIL = "sem_email@dominio.com"
UNKNOWN_STATE = UNKNOWN
UNKNOWN_CITY = "Desconhecido"

CUSTOMER_FIELDS = ["name", "email", "city", "state"]


def first_customer_rows(extract: DataFrame) -> DataFrame:
    """One row per raw customer id (null is one key), from its first sale by raw id."""
    return first_per_key(extract, ["raw_customer_id"], F.col("raw_sale_id"), CUSTOMER_FIELDS)


def clean_customers(extract: DataFrame) -> DataFrame:
    """Lenient customers: defaults for missing values, stripped title-case names.

    A blank name becomes empty and is not filled; email and state are filled
    only when null; the city is unchanged.
    """
    require_nonempty(extract, "clean_customers")
    firsts = first_customer_rows(extract)
    return firsts.select(
        "raw_customer_id",
        F.coalesce(title_case(strip_text("name")), F.lit(UNKNOWN_NAME)).alias("name"),
        F.coalesce(F.col("email"), F.lit(PLACEHOLDER_EMAIL)).alias("email"),
        "city",
        F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)).alias("state"),
    )


def clean_sales(extract: DataFrame) -> DataFrame:
    """Lenient sales: mapped status (``desconhecido`` on a miss) and missing-value flags.

    Only sales without a customer id are dropped; repeated rows stay.
    """
    require_nonempty(extract, "clean_sales")
    return extract.where(F.col("raw_customer_id").isNotNull()).select(
        "raw_sale_id",
        "raw_customer_id",
        "sale_date",
        "amount",
        map_status("status", default=UNKNOWN).alias("status"),
        F.col("amount").isNull().alias("amount_missing"),
        F.col("sale_date").isNull().alias("date_invalid"),
    )


def validate_customers(extract: DataFrame) -> DataFrame:
    """Strict customers: one row per raw customer id with ``valid`` and ``reasons``.

    Email is stripped and lower-cased, state cut to two characters, a missing
    name becomes empty before title case, a missing city ``Desconhecido``.
    Valid needs an ``@`` in the email and a non-empty name.
    """
    require_nonempty(extract, "validate_customers")
    return judge_customers(first_customer_rows(extract))


def judge_customers(firsts: DataFrame, *kept: str) -> DataFrame:
    """The rules of ``validate_customers`` for rows that have one raw customer each; columns ``kept`` stay."""
    normalised = firsts.select(
        "raw_customer_id",
        *kept,
        title_case(strip_text(F.coalesce(F.col("name"), F.lit("")))).alias("name"),
        normalize_email("email").alias("email"),
        strip_text(F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY))).alias("city"),
        state_code("state").alias("state"),
    )
    checks = [
        ("invalid_email", email_has_at("email")),
        ("empty_name", F.col("name") != ""),
    ]
    return normalised.withColumns(
        {"valid": checks[0][1] & checks[1][1], "reasons": reasons(*checks)}
    )


def validate_sales(extract: DataFrame, customers: DataFrame) -> DataFrame:
    """Strict sales: every extract row with ``valid`` and ``reasons``.

    Valid needs a mapped status, a date, an amount of at least zero and a
    customer that passed ``validate_customers``.  ``customers`` is that
    result; only its valid ids are joined (one row per id), so a hot customer
    does not multiply rows.
    """
    require_nonempty(extract, "validate_sales")
    return judge_sales(extract, customers)


def judge_sales(extract: DataFrame, customers: DataFrame) -> DataFrame:
    """The rules of ``validate_sales``, also for an empty extract."""
    good_ids = customers.where("valid").select("raw_customer_id", F.lit(True).alias("_customer_ok"))
    with_id = extract.where(F.col("raw_customer_id").isNotNull()).join(good_ids, "raw_customer_id", "left")
    without_id = extract.where(F.col("raw_customer_id").isNull()).withColumn("_customer_ok", F.lit(False))
    return judge_linked_sales(with_id.unionByName(without_id))


def judge_linked_sales(rows: DataFrame, *kept: str) -> DataFrame:
    """The rules of ``validate_sales`` for rows that know by ``_customer_ok`` if their customer is valid; ``kept`` stay."""
    rows = rows.withColumn("status", map_status("status"))
    checks = [
        ("unmapped_status", F.col("status").isNotNull()),
        ("invalid_date", F.col("sale_date").isNotNull()),
        ("invalid_amount", F.coalesce(F.col("amount") >= 0, F.lit(False))),
        ("invalid_customer", F.coalesce(F.col("_customer_ok"), F.lit(False))),
    ]
    valid = checks[0][1] & checks[1][1] & checks[2][1] & checks[3][1]
    return rows.select(
        "raw_sale_id",
        "sale_ref",
        F.col("raw_customer_id").alias("customer_id"),
        "email",
        "sale_date",
        "amount",
        "status",
        valid.alias("valid"),
        reasons(*checks).alias("reasons"),
        *kept,
    )


def reject_reason_counts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Rejected rows per entity and reason; a row with two reasons counts under each."""

    def per_reason(df: DataFrame, entity: str) -> DataFrame:
        return (
            df.where(~F.col("valid"))
            .select(F.explode(F.split("reasons", ",")).alias("reason"))
            .where(F.col("reason") != "")
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.lit(entity).alias("entity"), "reason", "rejected_rows")
        )

    return per_reason(customers, "customer").unionByName(per_reason(sales, "sale"))

"""Row-level rules.  Each returns a non-null boolean Column.

A null verdict would fall out of both the valid and the rejected side of a
split, so every rule folds null into ``False`` explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import _col, normalize_email, strip_text

# Address shape used by the column expectations: something, an at sign,
# something, a dot, something; unanchored.
EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"


def email_present(c: Column | str) -> Column:
    """False for null, or for an empty or ``nan`` value after strip and lower-case."""
    return F.coalesce(~normalize_email(c).isin("", "nan"), F.lit(False))


def email_has_at(c: Column | str) -> Column:
    """The stripped, lower-cased email contains ``@``; false for null."""
    return F.coalesce(normalize_email(c).contains("@"), F.lit(False))


def email_matches_pattern(c: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """The email as given contains a match of ``pattern`` anywhere; false for null."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def not_blank(c: Column | str) -> Column:
    """Not null and not empty after strip."""
    return F.coalesce(F.length(strip_text(c)) > 0, F.lit(False))


def non_negative(c: Column | str) -> Column:
    """Present and at least zero; no upper bound."""
    return F.coalesce(_col(c) >= 0, F.lit(False))


def reasons(*checks: tuple[str, Column]) -> Column:
    """Comma-joined names of the failed checks, in the given order; empty when all pass."""
    return F.concat_ws(",", *[F.when(~ok, F.lit(name)) for name, ok in checks])

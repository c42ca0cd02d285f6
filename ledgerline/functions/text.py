"""Text clean-up expressions that behave like Python's ``str`` methods.

Spark's ``trim`` removes only ASCII spaces and ``initcap`` only splits on
white space, while the sales feed carries tabs, newlines, no-break spaces and
hyphenated names.  These helpers stay JVM-side (regular expressions and
higher-order functions), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the four
# ASCII information separators (U+001C..U+001F) that str.isspace() accepts.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of letters, or a run of anything else; title case works run by run.
LETTER_RUNS_PATTERN = r"\p{L}+|\P{L}+"
# A letter right after a character that is neither a letter nor a space: the
# only case where Spark's space-delimited initcap differs from run-wise title case.
LETTER_AFTER_MARK = r"[^\p{L} ]\p{L}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    A character-set trim, native and code-generated, unlike a regular
    expression; it is applied to every text field of every feed line.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Capitalise every maximal run of letters: first upper, rest lower.

    ``ana-maria d'ávila`` becomes ``Ana-Maria D'Ávila`` and particles such as
    ``da`` become ``Da``, matching Python's ``str.title``.  The value is not
    stripped here; callers strip first when they need it.

    Most names separate their words by spaces only, where Spark's native
    ``initcap`` gives the same result; only values with a letter right after
    another mark (hyphen, apostrophe, digit, tab) take the run-by-run path.
    """
    col = _col(c)
    runs = F.regexp_extract_all(col, F.lit(LETTER_RUNS_PATTERN), 0)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(~col.rlike(LETTER_AFTER_MARK), F.initcap(col)).otherwise(F.array_join(cased, ""))


def normalize_email(c: Column | str) -> Column:
    """Strip, then lower-case."""
    return F.lower(strip_text(c))


def state_code(c: Column | str) -> Column:
    """Strip, then keep the first two characters; case is unchanged."""
    return F.substring(strip_text(c), 1, 2)


# Text values a CSV export writes for a missing value; each becomes null when
# the text is exactly equal to one of them (case and padding count).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-nan", "NULL", "null", "None", "<NA>", "#N/A")


def null_token_to_null(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Turn an exact null token into null, keep every other text byte for byte."""
    col = _col(c)
    return F.when(~col.isin(*tokens), col)

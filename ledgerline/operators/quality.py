"""Column expectations grouped into named suites.

A suite is a list of rules over one table.  Running it computes every rule's
unexpected count in one aggregate pass per table and returns one row per
rule; the data itself is returned unchanged.  Nulls count as expected except
under ``not_null``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from ledgerline.functions.rules import EMAIL_PATTERN


@dataclass(frozen=True)
class Rule:
    """One expectation: a rule name, the column it judges and its parameters."""

    rule: str
    column: str
    low: float | None = None
    high: float | None = None
    pattern: str | None = None

    def unexpected(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        if self.rule == "not_null":
            return F.count_if(c.isNull())
        if self.rule == "matches_pattern":
            return F.count_if(c.isNotNull() & ~c.rlike(self.pattern))
        if self.rule == "between":
            return F.count_if(c.isNotNull() & ~c.between(F.lit(self.low), F.lit(self.high)))
        if self.rule == "has_date_type":
            temporal = isinstance(df.schema[self.column].dataType, (DateType, TimestampType, TimestampNTZType))
            return F.lit(0) if temporal else F.count(F.lit(1))
        raise ValueError(f"unknown rule {self.rule}")


def not_null(column: str) -> Rule:
    return Rule("not_null", column)


def matches_pattern(column: str, pattern: str = EMAIL_PATTERN) -> Rule:
    return Rule("matches_pattern", column, pattern=pattern)


def between(column: str, low: float, high: float) -> Rule:
    return Rule("between", column, low=low, high=high)


def has_date_type(column: str) -> Rule:
    return Rule("has_date_type", column)


def run_suite(name: str, df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule of the suite: counts, success and the suite verdict."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [rule.unexpected(df).cast("bigint").alias(f"_u{i}") for i, rule in enumerate(rules)]
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(rule.rule).alias("rule"),
                F.lit(rule.column).alias("column_name"),
                F.col(f"_u{i}").alias("unexpected_count"),
            )
            for i, rule in enumerate(rules)
        ]
    )
    suite_ok = F.lit(True)
    for i in range(len(rules)):
        suite_ok = suite_ok & (F.col(f"_u{i}") == 0)
    rows = totals.select("row_count", suite_ok.alias("suite_success"), F.inline(entries))
    rows = rows.withColumn("success", F.col("unexpected_count") == 0)
    return rows.select(
        F.lit(name).alias("suite"),
        "rule",
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("unexpected_count").cast("bigint"),
        "success",
        "suite_success",
    )


def run_suites(suites: dict[str, tuple[DataFrame, list[Rule]]]) -> DataFrame:
    """Run several named suites; one row per rule of each."""
    results = [run_suite(name, df, rules) for name, (df, rules) in suites.items()]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out

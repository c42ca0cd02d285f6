"""Edge cases of the column functions, against hand-written expectations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    email_has_at,
    email_matches_pattern,
    email_present,
    map_status,
    non_negative,
    normalize_email,
    null_token_to_null,
    state_code,
    strip_text,
    title_case,
)


def values(spark, data, expr):
    df = spark.createDataFrame([(v,) for v in data], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_white_space(spark):
    data = ["\t ana \n", " x ", "a b", "\x1cq\x1f", None, "   "]
    assert values(spark, data, strip_text) == ["ana", "x", "a b", "q", None, ""]


def test_title_case_capitalises_each_run_of_letters(spark):
    data = ["ana-maria d'ávila", "JOÃO DA PAZ", "o'neil 2nd", "", None]
    assert values(spark, data, title_case) == ["Ana-Maria D'Ávila", "João Da Paz", "O'Neil 2Nd", "", None]


def test_title_after_strip_of_tab_padded_name(spark):
    assert values(spark, ["\tana-maria d'ávila  "], lambda c: title_case(strip_text(c))) == ["Ana-Maria D'Ávila"]


def test_state_code_keeps_case_and_null(spark):
    assert values(spark, [" São Paulo", None, " spX ", "a"], state_code) == ["Sã", None, "sp", "a"]


def test_normalize_email(spark):
    assert values(spark, [" Customer1@Example.COM ", None], normalize_email) == ["customer1@example.com", None]


def test_status_map_matches_exactly_after_strip_and_lower(spark):
    data = [" Concluído ", "concluido", "entregue", "FINALIZADO", "Em Trânsito", "atrasado ", None, "concluído"]
    assert values(spark, data, map_status) == [
        "entregue",
        None,
        None,
        "entregue",
        "em transporte",
        "atrasado",
        None,
        None,
    ]


def test_status_map_default(spark):
    assert values(spark, ["x", None, "pendente"], lambda c: map_status(c, default="desconhecido")) == [
        "desconhecido",
        "desconhecido",
        "em transporte",
    ]


@pytest.mark.parametrize(
    "email,present,has_at,pattern",
    [
        (" nan ", False, False, False),
        ("abc", True, False, False),
        ("a@b", True, True, False),
        ("a@b.c", True, True, True),
        (None, False, False, False),
        ("  ", False, False, False),
        ("x@@y.z", True, True, False),
    ],
)
def test_three_email_rules(spark, email, present, has_at, pattern):
    df = spark.createDataFrame([(email,)], "e string")
    row = df.select(email_present("e"), email_has_at("e"), email_matches_pattern("e")).first()
    assert tuple(row) == (present, has_at, pattern)


def test_amount_rule_folds_null_into_false(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("-0.01"),), (None,)], "a decimal(18,2)")
    assert [r[0] for r in df.select(non_negative("a")).collect()] == [True, False, False]


def test_null_tokens_are_exact(spark):
    data = ["NA", "nan", " nan ", "", "NULL", "x", None, "#N/A", "na"]
    assert values(spark, data, null_token_to_null) == [None, None, " nan ", None, None, "x", None, None, "na"]


def test_title_case_agrees_with_run_wise_model_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    import models

    alphabet = st.sampled_from(list("aZéÉçÃ -'\t1.́xY "))
    samples = []

    @settings(max_examples=300, database=None)
    @given(st.text(alphabet=alphabet, max_size=12))
    def collect(s):
        samples.append(s)

    collect()
    got = values(spark, samples, title_case)
    assert got == [models.title(s) for s in samples]


def test_strip_agrees_with_python_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list(" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　​ab"))
    samples = []

    @settings(max_examples=300, database=None)
    @given(st.text(alphabet=alphabet, max_size=8))
    def collect(s):
        samples.append(s)

    collect()
    assert values(spark, samples, strip_text) == [s.strip() for s in samples]


def test_first_day_since_matches_the_midnight_rule():
    import datetime as dt

    from ledgerline.plans.staging import first_day_since

    assert first_day_since(dt.datetime(2026, 4, 6, 6, 0), 30) == dt.date(2026, 3, 8)
    assert first_day_since(dt.datetime(2026, 6, 29, 12, 0), 30) == dt.date(2026, 5, 31)
    assert first_day_since(dt.datetime(2026, 6, 29, 0, 0), 30) == dt.date(2026, 5, 30)

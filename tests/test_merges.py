"""Merge jobs against row-by-row Python models on the small and odd tables.

New ids are open (any fresh distinct values above the stored ones), so rows
added by a merge are compared without their id, and the ids are checked on
their own.  Stored rows must keep their ids.
"""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import models
from ledgerline.operators.merge import scd2_merge, upsert_last_wins
from ledgerline.operators.ordering import line_bucket
from ledgerline.plans import calendar, jobs

FOLDERS = ["sf0001", "odd_dir"]


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def split_by_id(rows, id_col, max_stored):
    stored = {r[id_col]: r for r in rows if r[id_col] <= max_stored}
    added = [r for r in rows if r[id_col] > max_stored]
    return stored, added


def without(rows, col):
    return collections.Counter(tuple(sorted((k, v) for k, v in r.items() if k != col)) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_raw_customers_matches_row_by_row_model(spark, request, folder):
    folder = request.getfixturevalue(folder)
    raw = models.records(folder, "raw_customer_rows")
    expected = models.upsert(raw, models.candidates(models.feed_lines(folder)))
    got = rows_of(jobs.upsert_raw_customers_job(spark, folder))
    top = max(r["raw_customer_id"] for r in raw)
    got_stored, got_added = split_by_id(got, "raw_customer_id", top)
    exp_stored, exp_added = split_by_id(expected, "raw_customer_id", top)
    assert got_stored == exp_stored
    assert without(got_added, "raw_customer_id") == without(exp_added, "raw_customer_id")
    assert len({r["raw_customer_id"] for r in got}) == len(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scd2_merge_of_the_feed_matches_row_by_row_model(spark, request, folder):
    folder = request.getfixturevalue(folder)
    history = models.records(folder, "sale_history")
    batch = _feed_batch(folder)
    expected = models.scd2(history, batch, lambda b: calendar.FEED_RUN)
    got = rows_of(jobs.scd2_merge_job(spark, folder))
    _check_history(got, expected, history)


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_matches_one_merge_per_file(spark, request, folder):
    folder = request.getfixturevalue(folder)
    history = models.records(folder, "sale_history")
    batch = [b for b in _feed_batch(folder) if b["received_at"] is not None]
    expected = models.scd2(history, batch, lambda b: b["received_at"].date())
    got = rows_of(jobs.replay_status_history_job(spark, folder))
    _check_history(got, expected, history)


def _feed_batch(folder):
    out = []
    for r in models.feed_lines(folder):
        b = {
            "sale_key": None if r["sale_ref"] is None else str(r["sale_ref"]),
            "customer_id": r["customer_ref"],
            "sale_date": models.parse_date(r["sale_date"]),
            "amount": models.parse_amount(r["amount"]),
            "status": models.map_status(r["status"]),
            "received_at": r["received_at"],
        }
        if all(b[k] is not None for k in ("sale_key", "customer_id", "sale_date", "amount", "status")):
            out.append(b)
    return out


def _check_history(got, expected, history):
    top = max(r["sale_id"] for r in history)
    got_stored, got_added = split_by_id(got, "sale_id", top)
    exp_stored, exp_added = split_by_id(expected, "sale_id", top)
    assert got_stored == exp_stored
    assert without(got_added, "sale_id") == without(exp_added, "sale_id")
    assert len({r["sale_id"] for r in got}) == len(got)
    current = collections.Counter(r["sale_key"] for r in got if r["is_current"] and r["sale_key"] is not None)
    assert max(current.values()) == 1


def test_scd2_several_changes_in_one_load(spark):
    schema = "sale_id long, customer_id long, sale_date date, amount decimal(18,2), status string, sale_key string, valid_from date, valid_to date, is_current boolean"
    day0, day1 = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    history = spark.createDataFrame(
        [(1, 10, day0, D(5), "X", "k", day0, None, True), (2, 11, day0, D(7), "X", "other", day0, None, True),
         (3, 12, day0, D(9), "X", None, day0, None, True)],
        schema,
    )
    batch = spark.createDataFrame(
        [(10, day0, D(5), "X", "k", 1), (10, day0, D(5), "Y", "k", 2), (10, day0, D(5), "Y", "k", 3),
         (10, day0, D(5), "X", "k", 4), (11, day0, D(8), "X", "other", 5), (13, day0, D(1), "Z", "new", 6)],
        "customer_id long, sale_date date, amount decimal(18,2), status string, sale_key string, pos long",
    ).withColumn("_as_of", F.lit(day1))
    merged, added = scd2_merge(history, batch, "sale_key", "status", "pos", "sale_id", [line_bucket("pos")], ["pos"])
    got = sorted((r.sale_key or "", r.status, r.valid_from, r.valid_to, r.is_current) for r in merged.collect())
    assert got == sorted([
        ("", "X", day0, None, True),
        ("k", "X", day0, day1, False),
        ("k", "Y", day1, day1, False),
        ("k", "X", day1, None, True),
        ("new", "Z", day1, None, True),
        ("other", "X", day0, None, True),
    ])
    assert sorted(r.sale_id for r in added.collect()) == [4, 5, 6]


def test_upsert_variants_a_b_a_end_as_b_and_null_keys_add_rows(spark):
    target = spark.createDataFrame([(1, "e1", "old"), (2, None, "n")], "id long, email string, city string")
    batch = spark.createDataFrame(
        [("e1", "A", 1), ("e1", "B", 2), ("e2", "C", 3), (None, "D", 4), (None, "E", 5)],
        "email string, city string, pos long",
    )
    updated, added = upsert_last_wins(
        target, batch, "email", F.col("pos"), ["city"], "id", [line_bucket("_first")], ["_first"]
    )
    got = sorted((r.id, r.email or "", r.city) for r in updated.collect())
    assert got == [(1, "e1", "B"), (2, "", "n"), (3, "e2", "C"), (4, "", "D"), (5, "", "E")]

"""Rows are not sent around more often than a result needs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.merge import scd2_merge, upsert_last_wins
from ledgerline.operators.ordering import dense_ids, dense_ids_by_place, line_bucket
from ledgerline.plans.staging import stage_raw_sales
from ledgerline.schemas import FEED_ROWS, RAW_CUSTOMERS
from ledgerline.sources.feed import feed_lines, with_first_file, without_copies


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_numbered_rows_are_shuffled_once(spark, large_tables):
    rows = spark.range(0, 100, 3).withColumnRenamed("id", "place")
    numbered = dense_ids(rows, "id", F.lit(7), [line_bucket("place", 10)], ["place"])
    assert "SortMergeJoin" not in _plan(numbered)
    assert [(r.place, r.id) for r in numbered.orderBy("place").collect()] == [(3 * k, 8 + k) for k in range(34)]


def test_only_files_with_copies_are_shuffled_as_whole_rows(spark, large_tables):
    # made-up feed: b.csv landed twice, one line of c.csv too
    lines = [(f, n, None, n, "Ana", "a@x.com", "Natal", "RN", "2026-04-01", "1.00", "x") for f in ("a.csv", "b.csv", "c.csv") for n in (2, 3)]
    rows = spark.createDataFrame([*lines, *lines[2:5]], FEED_ROWS)
    once = without_copies(rows)
    assert sorted(map(repr, map(tuple, once.collect()))) == sorted(map(repr, lines))
    assert "SortMergeJoin" not in _plan(once) and "LeftAnti" in _plan(once)


def test_an_upsert_reads_its_batch_once(spark):
    stored = spark.createDataFrame([(5, "k1", "old"), (6, "k9", "old"), (7, None, "old")], "id long, key string, value string")
    place = F.col("id")
    key = F.when(place < 8, F.concat(F.lit("k"), place % 4))
    batch = spark.range(10).select(key.alias("key"), place.cast("string").alias("value"), place.alias("_pos"))
    updated, _ = upsert_last_wins(stored, batch, "key", F.col("_pos"), ["value"], "id", [line_bucket("_first")], ["_first"])
    assert "Range" not in _plan(updated)
    assert sorted(map(tuple, updated.collect())) == [
        (5, "k1", "5"), (6, "k9", "old"), (7, None, "old"), (8, "k0", "4"), (9, "k2", "6"), (10, "k3", "7"), (11, None, "8"), (12, None, "9"),
    ]


def test_a_type_2_merge_reads_its_batch_once_for_all_new_versions(spark):
    day = dt.date(2026, 4, 6)
    history = spark.createDataFrame([(3, "0", "a", dt.date(2026, 3, 30), None, True)], "id long, key string, status string, valid_from date, valid_to date, is_current boolean")
    batch = spark.range(4).select((F.col("id") % 2).cast("string").alias("key"), F.lit("b").alias("status"), F.col("id").alias("_pos"), F.lit(day).alias("_as_of"))
    merged, added = scd2_merge(history, batch, "key", "status", "_pos", "id", [line_bucket("_pos")], ["_pos"])
    assert "Range" not in _plan(added) and _plan(merged).count("Range (") == 1
    assert sorted((r.id, r.key, r.status, r.valid_to, r.is_current) for r in merged.collect()) == [(3, "0", "a", day, False), (4, "0", "b", None, True), (5, "1", "b", None, True)]


def test_lines_stay_where_they_are_for_their_place_and_file_name(spark, large_tables):
    rows = spark.createDataFrame([("a.csv", 2, None, 1, "Ana", "a@x.com", "Natal", "RN", "2026-04-01", "1.00", "x")], FEED_ROWS)
    files = spark.createDataFrame([("a.csv", dt.datetime(2026, 4, 1), "UTF-8")], "file_name string, received_at timestamp_ntz, encoding string")
    lines = feed_lines(rows, files)
    named = with_first_file(lines.select("_pos"), lines, "_pos")
    for df in (lines, named):
        assert "LeftOuter, BuildRight" in _plan(df) and "], LeftOuter\n" not in _plan(df)
    assert [(r._pos, r.first_file) for r in named.collect()] == [((1 << 32) + 2, "a.csv")]


def test_rows_without_gaps_are_numbered_by_their_place(spark):
    places = [2, 3, 4, 12, 14, 15, 30, 31]  # buckets of ten: only the second has a gap
    rows = spark.createDataFrame([(p,) for p in reversed(places)], "place long")
    numbered = dense_ids_by_place(rows, "id", F.lit(7), "place", size=10)
    assert [(r.place, r.id) for r in numbered.orderBy("place").collect()] == [(p, 8 + k) for k, p in enumerate(places)]


@pytest.mark.parametrize("holders", [1, 2])
def test_feed_lines_are_shuffled_once_to_find_their_customers(spark, large_tables, holders):
    # made-up feed: two files of two lines; with two holders, both customers have the email
    rows = [(f, n, None, n, "Ana", "a@x.com", "Natal", "RN", "2026-04-01", "1.00", "x") for f in ("a.csv", "b.csv") for n in (2, 3)]
    files = [(f, dt.datetime(2026, 4, d), "UTF-8") for d, f in ((2, "a.csv"), (1, "b.csv"))]
    lines = feed_lines(spark.createDataFrame(rows, FEED_ROWS), spark.createDataFrame(files, "file_name string, received_at timestamp_ntz, encoding string"))
    customers = spark.createDataFrame([(k, "Ana", "a@x.com", "Natal", "RN", True) for k in range(holders)], RAW_CUSTOMERS)
    staged = stage_raw_sales(lines.checkpoint(), customers, spark.createDataFrame([(5,)], "raw_sale_id long"))
    if holders == 1:
        assert "hashpartitioning(_bucket0" not in _plan(staged)
    found = [(r.raw_sale_id, r.feed_file, r.line_no) for r in staged.orderBy("raw_sale_id").collect()]
    places = [(f, n) for f in ("b.csv", "a.csv") for n in (2, 3) for _ in range(holders)]
    assert found == [(6 + k, *place) for k, place in enumerate(places)]

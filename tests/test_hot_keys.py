"""Split hot keys: the run-wise lag and lead equal one window per key.

Every key is treated as hot here (threshold of one row) and runs are made a
few positions long, so nearly every run edge is stitched across runs.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

import test_merges
from compare import diff, duckdb_rows, spark_rows
from ledgerline.operators import ordering
from ledgerline.operators.ordering import hot_keys, key_runs, shift_within_key
from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import REFERENCE_SQL


@pytest.fixture
def every_key_hot(monkeypatch):
    monkeypatch.setattr(ordering, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(ordering, "RUN_BITS", 1)


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["a", "b", "c", "hot", "hot", "hot", "hot"])
        value = rng.choice(["X", "Y", None])
        rows.append((key, rng.randrange(0, 400), i, value, rng.random() < 0.1))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("step", [1, -1])
def test_shift_equals_one_window_per_key(spark, seed, step):
    df = spark.createDataFrame(_rows(seed, 300), "k string, pos long, tie long, v string, lead_row boolean")
    df = df.withColumn("rank", F.when(F.col("lead_row"), 0).otherwise(1))
    order = ["rank", "pos", "tie"]
    plain_shift = F.lag if step == 1 else F.lead
    expected = df.withColumn(
        "got", plain_shift(F.struct("v", "tie")).over(Window.partitionBy("k").orderBy(*order))
    )
    hot = hot_keys(df, "k", min_rows=40)
    assert hot is not None and hot.count() < 4
    flagged = key_runs(df, "k", hot, F.col("pos"), first=F.col("lead_row"), bits=2)
    got = shift_within_key(flagged, "k", order, ["v", "tie"], "got", step=step).drop("_hot", "_run")
    key = ["k", "pos", "tie", "v", "lead_row", "got"]
    assert sorted(map(tuple, got.select(key).collect()), key=repr) == sorted(
        map(tuple, expected.select(key).collect()), key=repr
    )


def test_shift_rejects_other_steps(spark):
    df = spark.createDataFrame([("a", 1)], "k string, pos long")
    with pytest.raises(ValueError):
        shift_within_key(df, "k", ["pos"], ["pos"], "out", step=2)


def test_no_hot_keys_keeps_one_window_per_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, pos long")
    assert hot_keys(df, "k", min_rows=3) is None
    got = shift_within_key(df, "k", ["pos"], ["pos"], "prev").orderBy("pos").collect()
    assert [r.prev.pos if r.prev else None for r in got] == [None, 1, None]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_scd2_merge_with_every_key_split(spark, request, folder, every_key_hot):
    test_merges.test_scd2_merge_of_the_feed_matches_row_by_row_model(spark, request, folder)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_replay_with_every_key_split(spark, request, folder, every_key_hot):
    test_merges.test_replay_matches_one_merge_per_file(spark, request, folder)


@pytest.mark.parametrize("name", ["classify_sale_changes", "status_transition_counts"])
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_labels_and_transitions_with_every_key_split(spark, request, folder, name, every_key_hot):
    folder = request.getfixturevalue(folder)
    job = {"classify_sale_changes": jobs.classify_sale_changes_job,
           "status_transition_counts": jobs.status_transition_counts_job}[name]
    problem = diff(spark_rows(job(spark, folder)), duckdb_rows(folder, REFERENCE_SQL[name]))
    assert problem is None, problem

"""Customer merges, city history and repairs against their SQL, and again on their own results."""

from __future__ import annotations

import datetime as dt

import pytest

import models
from compare import diff, duckdb_rows, normalise, spark_rows
from ledgerline.operators import ordering
from ledgerline.operators.merge import undo_merges
from ledgerline.plans import calendar, customers, jobs, repairs
from ledgerline.sources.tables import read_table

JOBS = {
    "merge_candidates": (customers.customer_merge_candidates_job, customers.CUSTOMER_MERGE_CANDIDATES_SQL),
    "merged_customers": (customers.merge_duplicate_customers_job, customers.MERGE_DUPLICATE_CUSTOMERS_SQL),
    "city_history": (customers.customer_city_history_job, customers.CUSTOMER_CITY_HISTORY_SQL),
    "undone_runs": (repairs.undo_weekly_runs_job, repairs.UNDO_WEEKLY_RUNS_SQL),
    "compared_layers": (repairs.reconcile_sales_layers_job, repairs.RECONCILE_SALES_LAYERS_SQL),
    "recovered_orphans": (repairs.recover_orphan_sales_job, repairs.RECOVER_ORPHAN_SALES_SQL),
    "rebuilt_history": (repairs.rebuild_sales_history_job, repairs.REBUILD_SALES_HISTORY_SQL),
    "erased_customers": (customers.erase_inactive_customers_job, customers.ERASE_INACTIVE_CUSTOMERS_SQL),
}


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, request, folder, name):
    folder = request.getfixturevalue(folder)
    job, sql = JOBS[name]
    problem = diff(spark_rows(job(spark, folder)), duckdb_rows(folder, sql))
    assert problem is None, problem


def test_city_history_is_the_same_when_every_buyer_is_split(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ordering, "RUN_BITS", 1)
    split = customers.city_history(jobs._lines(spark, odd_dir), min_hot_rows=1)
    problem = diff(spark_rows(split), duckdb_rows(odd_dir, customers.CUSTOMER_CITY_HISTORY_SQL))
    assert problem is None, problem


def test_merging_merged_customers_changes_nothing(spark, odd_dir):
    history = customers.merge_duplicate_customers_job(spark, odd_dir)
    run = jobs._run(spark, "merge_customers", odd_dir)
    assert read_table(spark, run, "customer_dim").count() < read_table(spark, odd_dir, "customer_dim").count()
    again = customers.merge_duplicate_customers_job(spark, run)
    assert normalise(again.collect()) == normalise(history.collect())
    assert customers.customer_merge_candidates_job(spark, run).count() == 0


def test_undoing_a_load_gives_the_history_before_it(spark, odd_dir):
    day = dt.date(2026, 4, 6)
    before = read_table(spark, odd_dir, "sale_history")
    loaded = jobs.load_history_job(spark, odd_dir, day)
    assert loaded.where("valid_from = date'2026-04-06'").count() > 0
    assert normalise(undo_merges(loaded, day).collect()) == normalise(before.collect())


def test_recovering_again_finds_nothing(spark, odd_dir):
    found = repairs.recover_orphan_sales_job(spark, odd_dir)
    assert found.where("recovered").count() > 0
    again = repairs.recover_orphans(found.drop("recovered"), read_table(spark, odd_dir, "raw_customer_rows"))
    assert again.where("recovered").count() == 0
    assert normalise(again.drop("recovered").collect()) == normalise(found.drop("recovered").collect())


def test_rebuilt_history_is_the_same_when_every_order_is_split(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ordering, "RUN_BITS", 1)
    raw_sales, raw_customers, curated = (read_table(spark, odd_dir, name) for name in ("raw_sale_rows", "raw_customer_rows", "customer_dim"))
    split = repairs.rebuild_history(raw_sales, raw_customers, repairs.curated_owners(raw_customers, curated), min_hot_rows=2)
    problem = diff(spark_rows(split), duckdb_rows(odd_dir, repairs.REBUILD_SALES_HISTORY_SQL))
    assert problem is None, problem


def test_erasing_again_changes_nothing_and_clears_the_raw_customers(spark, odd_dir):
    erased = customers.erase_inactive_customers_job(spark, odd_dir)
    run = jobs._run(spark, "erase_inactive_customers", odd_dir, calendar.LAST_ACTIVE_DAY)
    assert normalise(customers.erase_inactive_customers_job(spark, run).collect()) == normalise(erased.collect())
    people = lambda folder, name: {r.email.strip().lower() for r in read_table(spark, folder, name).collect() if r.email is not None}
    gone = people(odd_dir, "customer_dim") - people(run, "customer_dim") - {"", "nan"}
    assert gone and not gone & people(run, "raw_customer_rows")
    assert people(odd_dir, "raw_customer_rows") - gone == people(run, "raw_customer_rows")


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_people_are_what_chains_of_records_join(spark, request, folder):
    folder = request.getfixturevalue(folder)
    records = [(r["customer_ref"], r["email"]) for r in models.records(folder, "feed_rows")]
    records += [(r["customer_id"], r["email"]) for r in models.records(folder, "customer_dim")]
    above, email_of = {}, lambda e: None if e is None or e.strip().lower() in ("", "nan") else e.strip().lower()

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for number, email in records:
        ends = [top(x) for x in (number, email_of(email)) if x is not None]
        above.update({x: min(ends, key=lambda e: (isinstance(e, str), e)) for x in ends})
    expected = {("email" if isinstance(x, str) else "number", str(x), None if isinstance(top(x), str) else top(x)) for x in list(above)}
    got = [tuple(r) for r in customers.unify_customers_job(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_people_joined_by_a_long_chain(spark):
    rows = [(k + j, f"mail{k}@x") for k in range(60) for j in (0, 1)] + [(None, "alone@x"), (900, None), (901, " NaN ")]
    got = {(r.kind, r.identifier): r.person_id for r in customers.unify_people(spark.createDataFrame(rows, "number long, email string")).collect()}
    assert {v for (_, name), v in got.items() if name not in ("alone@x", "900", "901")} == {0}
    assert (got["email", "alone@x"], got["number", "900"], got["number", "901"], len(got)) == (None, 900, 901, 61 + 60 + 3)

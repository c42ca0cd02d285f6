"""Loads: insert-if-absent of customers, append and type-2 loads of sales, direct load replay."""

from __future__ import annotations

import collections

import pytest

import models
from ledgerline.plans import calendar, jobs
from test_merges import _check_history, rows_of

FOLDERS = ["sf0001", "odd_dir"]


def _insert_model(customers, valid_customers):
    table = [dict(c) for c in customers]
    emails = {c["email"] for c in table if c["email"] is not None}
    next_id = max(c["customer_id"] for c in table)
    for v in sorted(valid_customers, key=lambda r: (r["raw_customer_id"] is None, r["raw_customer_id"] or 0)):
        if v["valid"] and v["email"] not in emails:
            next_id += 1
            emails.add(v["email"])
            table.append({"customer_id": next_id, **{k: v[k] for k in ("name", "email", "city", "state")}})
    return table


def _email_index(customers):
    index = {}
    for c in customers:
        if c["email"] is not None:
            key = c["email"].strip().lower()
            index[key] = min(index.get(key, c["customer_id"]), c["customer_id"])
    return index


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_history_matches_row_by_row_model(spark, request, folder):
    folder = request.getfixturevalue(folder)
    valid_customers = rows_of(jobs.validate_customers_job(spark, folder))
    valid_sales = rows_of(jobs.validate_sales_job(spark, folder))
    customers = _insert_model(models.records(folder, "customer_dim"), valid_customers)
    index = _email_index(customers)
    batch = []
    for s in sorted(valid_sales, key=lambda r: r["raw_sale_id"]):
        key = None if s["email"] is None else s["email"].strip().lower()
        if s["valid"] and key in index:
            batch.append({
                "customer_id": index[key],
                "sale_date": s["sale_date"],
                "amount": s["amount"],
                "status": s["status"],
                "sale_key": str(s["sale_ref"] if s["sale_ref"] is not None else s["raw_sale_id"]),
            })
    history = models.records(folder, "sale_history")
    expected = models.scd2(history, batch, lambda b: calendar.NEXT_RUN)
    got = rows_of(jobs.load_history_job(spark, folder))
    # customers match by id only through the model's id order; compare through email instead
    by_id_got = {c["customer_id"]: c["email"] for c in rows_of(jobs.insert_new_customers_job(spark, folder))}
    by_id_exp = {c["customer_id"]: c["email"] for c in customers}
    for rows, ids in ((got, by_id_got), (expected, by_id_exp)):
        for r in rows:
            r["customer_id"] = ids.get(r["customer_id"], r["customer_id"])
    _check_history(got, expected, history)


def test_direct_load_refuses_a_batch_without_a_required_column(spark, sf0001):
    from ledgerline.sources.feed import feed_lines
    from ledgerline.sources.tables import MissingColumnsError

    rows = jobs._table(spark, sf0001, "feed_rows").drop("sale_ref")
    with pytest.raises(MissingColumnsError):
        feed_lines(rows, jobs._table(spark, sf0001, "feed_files"))

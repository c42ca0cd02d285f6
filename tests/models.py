"""Row-by-row Python models of the pipeline rules, used as brute-force oracles.

They walk the rows in order with plain dictionaries, the way a single
process would, so they state the semantics independently of the Spark plans.
Only suitable for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pyarrow.parquet as pq
import regex

STATUS = {
    "concluído": "entregue",
    "finalizado": "entregue",
    "pendente": "em transporte",
    "em trânsito": "em transporte",
    "encaminhado": "em transporte",
    "atrasado": "atrasado",
}


def strip(s):
    return None if s is None else s.strip()


def title(s):
    if s is None:
        return None
    return "".join(
        (r[0].upper() + r[1:].lower()) if regex.match(r"\p{L}", r) else r for r in regex.findall(r"\p{L}+|\P{L}+", s)
    )


def map_status(s):
    s = strip(s)
    return None if s is None else STATUS.get(s.lower())


def parse_date(s):
    s = strip(s)
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def parse_amount(s):
    s = strip(s)
    if s is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", s):
        return None
    d = decimal.Decimal(s).quantize(decimal.Decimal("0.01"))
    return d if abs(d) < decimal.Decimal(10) ** 16 else None


def email_present(s):
    s = strip(s)
    return s is not None and s.lower() not in ("", "nan")


def feed_lines(folder: str) -> list[dict]:
    """Distinct feed lines in feed order, each with its file's first arrival."""
    first = {}
    for f in records(folder, "feed_files"):
        if f["received_at"] is not None:
            prev = first.get(f["file_name"])
            first[f["file_name"]] = f["received_at"] if prev is None else min(prev, f["received_at"])
    out, seen = [], set()
    for r in records(folder, "feed_rows"):
        if (r["feed_file"], r["line_no"]) in seen:
            continue
        seen.add((r["feed_file"], r["line_no"]))
        r["received_at"] = first.get(r["feed_file"])
        out.append(r)
    never = dt.datetime(9999, 12, 31, 23, 59, 59)
    out.sort(key=lambda r: (r["received_at"] or never, r["feed_file"], r["line_no"]))
    return out


def candidates(lines: list[dict]) -> list[dict]:
    """Distinct raw customer tuples at their first position, in first-position order."""
    seen = {}
    for pos, r in enumerate(lines):
        key = (r["name"], r["email"], r["city"], r["state"])
        if key not in seen:
            st = strip(r["state"])
            seen[key] = {
                "name": r["name"],
                "email": r["email"],
                "city": r["city"],
                "state": None if st is None else st[:2],
                "flag_valid": email_present(r["email"]),
                "pos": pos,
            }
    return list(seen.values())


def upsert(raw: list[dict], cands: list[dict]) -> list[dict]:
    """Type-1 upsert on exact email, row by row; new rows get ids max+1, max+2, ..."""
    table = [dict(r) for r in raw]
    by_email = {r["email"]: r for r in table if r["email"] is not None}
    next_id = max([r["raw_customer_id"] for r in table], default=0)
    for c in cands:
        vals = {k: c[k] for k in ("name", "city", "state", "flag_valid")}
        if c["email"] is not None and c["email"] in by_email:
            by_email[c["email"]].update(vals)
        else:
            next_id += 1
            row = {"raw_customer_id": next_id, "email": c["email"], **vals}
            table.append(row)
            if c["email"] is not None:
                by_email[c["email"]] = row
    return table


def scd2(history: list[dict], batch: list[dict], as_of_of, key="sale_key") -> list[dict]:
    """Type-2 merge, row by row: each batch row compared with the live version of its key."""
    table = [dict(r) for r in history]
    live = {r[key]: r for r in table if r["is_current"] and r[key] is not None}
    next_id = max([r["sale_id"] for r in table], default=0)
    for b in batch:
        cur = live.get(b[key])
        if cur is not None and cur["status"] == b["status"]:
            continue
        as_of = as_of_of(b)
        if cur is not None:
            cur["valid_to"] = as_of
            cur["is_current"] = False
        next_id += 1
        row = {
            "sale_id": next_id,
            "customer_id": b["customer_id"],
            "sale_date": b["sale_date"],
            "amount": b["amount"],
            "status": b["status"],
            key: b[key],
            "valid_from": as_of,
            "valid_to": None,
            "is_current": True,
        }
        table.append(row)
        live[b[key]] = row
    return table


def records(folder: str, table: str) -> list[dict]:
    """Rows of a stored table as dictionaries of plain Python values."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def validated_customers(sales: list[dict], raw: dict[int, dict]) -> list[dict]:
    """One judged row for each raw customer of the sales, null included."""
    out = []
    for i in {s["raw_customer_id"] for s in sales}:
        r = raw.get(i) or dict.fromkeys(("name", "email", "city", "state"))
        email, state = strip(r["email"]), strip(r["state"])
        row = {"raw_customer_id": i, "name": title((r["name"] or "").strip()), "email": None if email is None else email.lower()}
        row |= {"city": (r["city"] if r["city"] is not None else "Desconhecido").strip(), "state": None if state is None else state[:2]}
        out.append(row | {"valid": "@" in (row["email"] or "") and row["name"] != ""})
    return out


def inserted_customers(customers: list[dict], valid: list[dict]) -> list[dict]:
    """Insert-if-absent by exact email, in raw id order."""
    table = [dict(c) for c in customers]
    emails = {c["email"] for c in table if c["email"] is not None}
    for v in sorted((v for v in valid if v["valid"]), key=lambda r: r["raw_customer_id"]):
        if v["email"] not in emails:
            emails.add(v["email"])
            table.append({"customer_id": max(c["customer_id"] for c in table) + 1, **{k: v[k] for k in ("name", "email", "city", "state")}})
    return table


def weekly_run(tables: dict[str, list[dict]], lines: list[dict], now: dt.datetime) -> dict[str, list[dict]]:
    """The tables after one weekly run over the lines of its new files."""
    raw = upsert(tables["raw_customer_rows"], candidates(lines))
    by_email = {r["email"]: r["raw_customer_id"] for r in raw if r["email"] is not None}
    stored, top = tables["raw_sale_rows"], max((s["raw_sale_id"] for s in tables["raw_sale_rows"]), default=0)
    own = [
        {
            "raw_sale_id": top + k + 1, "raw_customer_id": by_email[r["email"]] if strip(r["email"]) else None, "sale_ref": r["sale_ref"],
            "sale_date": parse_date(r["sale_date"]), "amount": parse_amount(r["amount"]), "status": r["status"],
        }
        for k, r in enumerate(lines)
    ]
    last = {s["sale_ref"]: s["raw_sale_id"] for s in sorted(stored + own, key=lambda s: s["raw_sale_id"])}
    since = now - dt.timedelta(days=30)
    recent = [
        s for s in stored + own
        if s["sale_date"] and dt.datetime.combine(s["sale_date"], dt.time()) >= since
        and (s["raw_sale_id"] > top or s["sale_ref"] is None or last[s["sale_ref"]] == s["raw_sale_id"])
    ]
    raw_by_id = {r["raw_customer_id"]: r for r in raw}
    valid = validated_customers(recent, raw_by_id)
    customers = inserted_customers(tables["customer_dim"], valid)
    good, owner = {v["raw_customer_id"] for v in valid if v["valid"]}, {}
    for c in sorted(customers, key=lambda c: -c["customer_id"]):
        if c["email"] is not None:
            owner[c["email"].strip().lower()] = c["customer_id"]
    batch = []
    for s in sorted(recent, key=lambda s: s["raw_sale_id"]):
        status = map_status(s["status"])
        if status and s["amount"] is not None and s["amount"] >= 0 and s["raw_customer_id"] in good:
            email = raw_by_id[s["raw_customer_id"]]["email"].strip().lower()
            if email in owner:
                key = f"raw-{s['raw_sale_id']}" if s["sale_ref"] is None else str(s["sale_ref"])
                batch.append({"customer_id": owner[email], "sale_date": s["sale_date"], "amount": s["amount"], "status": status, "sale_key": key})
    history = scd2(tables["sale_history"], batch, lambda b: now.date())
    return {"raw_customer_rows": raw, "raw_sale_rows": stored + own, "customer_dim": customers, "sale_history": history}

"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is one SELECT over the stored tables registered as views under
their own names.  The tests run it next to the Spark job and compare the
rows; it is a second, independent statement of what the job computes, not
the way the job runs.  Dates are the defaults of ``plans.calendar``.
"""

from __future__ import annotations

# Python's str.strip() white space (see functions.text), in RE2 syntax.
_WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '\A{_WS}+|{_WS}+\z', '', 'g')"


def _title(x: str) -> str:
    return (
        rf"array_to_string(list_transform(regexp_extract_all({x}, '\p{{L}}+|\P{{L}}+'),"
        r" lambda r: upper(r[1]) || lower(r[2:])), '')"
    )


def _status(x: str) -> str:
    return (
        f"CASE lower({_strip(x)}) WHEN 'concluído' THEN 'entregue' WHEN 'finalizado' THEN 'entregue'"
        " WHEN 'pendente' THEN 'em transporte' WHEN 'em trânsito' THEN 'em transporte'"
        " WHEN 'encaminhado' THEN 'em transporte' WHEN 'atrasado' THEN 'atrasado' END"
    )


def _date(x: str) -> str:
    s = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')"
        f" AND substr({s}, 1, 4) <> '0000' THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def _amount(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '-?[0-9]+([.][0-9]{{1,2}})?') THEN TRY_CAST({s} AS DECIMAL(18,2)) END"


def _present(x: str) -> str:
    return f"coalesce(lower({_strip(x)}) NOT IN ('', 'nan'), false)"


# Distinct feed lines with their file's first arrival and feed-order columns.
_LINES = """
arrivals AS (SELECT file_name, min(received_at) AS received_at FROM feed_files GROUP BY file_name),
lines AS (
  SELECT l.*, a.received_at, coalesce(a.received_at, TIMESTAMP '9999-12-31 23:59:59') AS _at
  FROM (SELECT DISTINCT * FROM feed_rows) l LEFT JOIN arrivals a ON l.feed_file = a.file_name
)"""

SCAN_FEED_SQL = f"""
WITH {_LINES}
SELECT feed_file, line_no, customer_ref, sale_ref,
  {", ".join(f"CASE WHEN {c} IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE {c} END AS {c}" for c in ["name", "email", "city", "state", "sale_date"])},
  {_amount("amount")} AS amount,
  CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN NULL ELSE status END AS status
FROM lines
"""

FEED_PREVIEW_SQL = f"""
WITH {_LINES}
SELECT feed_file, line_no, customer_ref, sale_ref, name, email, city, state, sale_date, amount, status
FROM lines ORDER BY _at, feed_file, line_no LIMIT 5
"""

NORMALIZE_FEED_SQL = f"""
WITH {_LINES}
SELECT feed_file, line_no, customer_ref, CAST(sale_ref AS VARCHAR) AS sale_key,
  {_title(_strip("name"))} AS name, lower({_strip("email")}) AS email, {_strip("city")} AS city,
  substr({_strip("state")}, 1, 2) AS state, {_date("sale_date")} AS sale_date, {_amount("amount")} AS amount,
  {_status("status")} AS status
FROM lines
"""

EMAIL_RULE_FLAGS_SQL = f"""
WITH {_LINES}
SELECT feed_file, line_no, email, {_present("email")} AS present,
  coalesce(contains(lower({_strip("email")}), '@'), false) AS has_at,
  coalesce(regexp_matches(email, '[^@]+@[^@]+\\.[^@]+'), false) AS pattern
FROM lines
"""

UNMAPPED_STATUS_VALUES_SQL = f"""
WITH {_LINES}
SELECT lower({_strip("status")}) AS status_text, count(*)::BIGINT AS lines
FROM lines WHERE ({_status("status")}) IS NULL GROUP BY 1
"""

FILE_LINE_COUNTS_SQL = f"""
WITH {_LINES}
SELECT feed_file, min(received_at) AS received_at, count(*)::BIGINT AS lines,
  count_if(NOT {_present("email")})::BIGINT AS no_email,
  count_if(({_date("sale_date")}) IS NULL)::BIGINT AS bad_date,
  count_if(coalesce(({_amount("amount")}) < 0, true))::BIGINT AS bad_amount,
  count_if(({_status("status")}) IS NULL)::BIGINT AS unmapped_status
FROM lines GROUP BY feed_file
"""

LOST_LATE_SALES_SQL = f"""
WITH {_LINES},
parsed AS (SELECT feed_file, line_no, sale_ref, {_date("sale_date")} AS sale_date, received_at FROM lines)
SELECT feed_file, line_no, sale_ref, sale_date, received_at,
  CASE WHEN sale_date IS NULL THEN NULL ELSE CAST(date_diff('day', sale_date, CAST(received_at AS DATE)) AS INTEGER) END AS days_late,
  CASE WHEN sale_date IS NULL THEN 'no_date' ELSE 'late' END AS reason
FROM parsed
WHERE sale_date IS NULL OR CAST(sale_date AS TIMESTAMP) < received_at - INTERVAL 30 DAY
"""

REDELIVERED_FILES_SQL = """
SELECT file_name, count(*)::BIGINT AS deliveries, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at
FROM feed_files GROUP BY file_name HAVING count(*) >= 2
"""

REPEATED_FEED_LINES_SQL = f"""
WITH {_LINES}
SELECT customer_ref, sale_ref, name, email, city, state, sale_date, amount, status,
  count(*)::BIGINT AS line_count, count(DISTINCT feed_file)::BIGINT AS file_count,
  arg_min(feed_file, (_at, feed_file, line_no)) AS first_file,
  arg_min(line_no, (_at, feed_file, line_no)) AS first_line
FROM lines
GROUP BY customer_ref, sale_ref, name, email, city, state, sale_date, amount, status
HAVING count(*) >= 2
"""

_CANDIDATES = f"""
cand AS (
  SELECT name, email, city, state AS raw_state,
    arg_min(feed_file, (_at, feed_file, line_no)) AS first_file,
    arg_min(line_no, (_at, feed_file, line_no)) AS first_line,
    min((_at, feed_file, line_no)) AS pos
  FROM lines GROUP BY name, email, city, state
)"""

RAW_CUSTOMER_CANDIDATES_SQL = f"""
WITH {_LINES}, {_CANDIDATES}
SELECT name, email, city, substr({_strip("raw_state")}, 1, 2) AS state, {_present("email")} AS flag_valid,
  first_file, first_line
FROM cand
"""

ASSIGN_CUSTOMER_IDS_SQL = f"""
WITH {_LINES}, {_CANDIDATES},
needing AS (
  SELECT c.* FROM cand c
  WHERE c.email IS NULL OR (
    c.pos = (SELECT min(c2.pos) FROM cand c2 WHERE c2.email = c.email)
    AND NOT EXISTS (SELECT 1 FROM raw_customer_rows r WHERE r.email = c.email))
)
SELECT (SELECT coalesce(max(raw_customer_id), 0) FROM raw_customer_rows) + row_number() OVER (ORDER BY pos) AS raw_customer_id,
  name, email, city, substr({_strip("raw_state")}, 1, 2) AS state, first_file, first_line
FROM needing
"""

LINK_FEED_EMAILS_SQL = f"""
WITH {_LINES}
SELECT l.feed_file, l.line_no, l.email,
  CASE WHEN length({_strip("l.email")}) > 0 THEN r.raw_customer_id END AS raw_customer_id,
  (CASE WHEN length({_strip("l.email")}) > 0 THEN r.raw_customer_id END) IS NOT NULL AS flag_valid
FROM lines l LEFT JOIN raw_customer_rows r ON l.email = r.email
"""

RECENT_EXTRACT_SQL = """
SELECT s.raw_customer_id, c.name, c.email, c.city, c.state, s.raw_sale_id, s.sale_ref, s.sale_date, s.amount, s.status
FROM raw_sale_rows s LEFT JOIN raw_customer_rows c ON s.raw_customer_id = c.raw_customer_id
WHERE CAST(s.sale_date AS TIMESTAMP) >= TIMESTAMP '2026-04-06 06:00:00' - INTERVAL 30 DAY
"""

ORPHAN_RAW_SALES_SQL = """
SELECT raw_sale_id, raw_customer_id, sale_ref, sale_date, amount, status,
  CASE WHEN raw_customer_id IS NULL THEN 'no_customer_id' ELSE 'unknown_customer' END AS reason
FROM raw_sale_rows s
WHERE raw_customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM raw_customer_rows c WHERE c.raw_customer_id = s.raw_customer_id)
"""

_EXTRACT = f"extract AS ({RECENT_EXTRACT_SQL})"
_FIRSTS = """firsts AS (
  SELECT raw_customer_id, min(raw_sale_id) AS first_sale FROM extract GROUP BY raw_customer_id
),
first_rows AS (
  SELECT e.raw_customer_id, e.name, e.email, e.city, e.state
  FROM extract e JOIN firsts f ON e.raw_sale_id = f.first_sale
)"""

CLEAN_BATCH_CUSTOMERS_SQL = f"""
WITH {_EXTRACT}, {_FIRSTS}
SELECT raw_customer_id, coalesce({_title(_strip("name"))}, 'Nome Desconhecido') AS name,
  coalesce(email, 'sem_email@dominio.com') AS email, city, coalesce(state, 'desconhecido') AS state
FROM first_rows
"""

CLEAN_BATCH_SALES_SQL = f"""
WITH {_EXTRACT}
SELECT raw_sale_id, raw_customer_id, sale_date, amount, coalesce({_status("status")}, 'desconhecido') AS status,
  amount IS NULL AS amount_missing, sale_date IS NULL AS date_invalid
FROM extract WHERE raw_customer_id IS NOT NULL
"""

_VALID_CUSTOMERS = f"""vc AS (
  SELECT raw_customer_id, {_title(_strip("coalesce(name, '')"))} AS name, lower({_strip("email")}) AS email,
    {_strip("coalesce(city, 'Desconhecido')")} AS city, substr({_strip("state")}, 1, 2) AS state
  FROM first_rows
),
vcv AS (
  SELECT *, coalesce(contains(email, '@'), false) AS ok_email, name <> '' AS ok_name FROM vc
)"""

VALIDATE_CUSTOMERS_SQL = f"""
WITH {_EXTRACT}, {_FIRSTS}, {_VALID_CUSTOMERS}
SELECT raw_customer_id, name, email, city, state, ok_email AND ok_name AS valid,
  concat_ws(',', CASE WHEN NOT ok_email THEN 'invalid_email' END, CASE WHEN NOT ok_name THEN 'empty_name' END) AS reasons
FROM vcv
"""

_VALID_SALES = f"""vs AS (
  SELECT e.raw_sale_id, e.sale_ref, e.raw_customer_id AS customer_id, e.email, e.sale_date, e.amount,
    {_status("e.status")} AS status,
    coalesce(c.ok_email AND c.ok_name, false) AS ok_customer
  FROM extract e LEFT JOIN vcv c ON e.raw_customer_id = c.raw_customer_id
),
vsv AS (
  SELECT *, status IS NOT NULL AS ok_status, sale_date IS NOT NULL AS ok_date,
    coalesce(amount >= 0, false) AS ok_amount FROM vs
)"""

VALIDATE_SALES_SQL = f"""
WITH {_EXTRACT}, {_FIRSTS}, {_VALID_CUSTOMERS}, {_VALID_SALES}
SELECT raw_sale_id, sale_ref, customer_id, email, sale_date, amount, status,
  ok_status AND ok_date AND ok_amount AND ok_customer AS valid,
  concat_ws(',', CASE WHEN NOT ok_status THEN 'unmapped_status' END, CASE WHEN NOT ok_date THEN 'invalid_date' END,
    CASE WHEN NOT ok_amount THEN 'invalid_amount' END, CASE WHEN NOT ok_customer THEN 'invalid_customer' END) AS reasons
FROM vsv
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH {_EXTRACT}, {_FIRSTS}, {_VALID_CUSTOMERS}, {_VALID_SALES},
rc AS (SELECT 'customer' AS entity, 'invalid_email' AS reason FROM vcv WHERE NOT ok_email
       UNION ALL SELECT 'customer', 'empty_name' FROM vcv WHERE NOT ok_name
       UNION ALL SELECT 'sale', 'unmapped_status' FROM vsv WHERE NOT ok_status
       UNION ALL SELECT 'sale', 'invalid_date' FROM vsv WHERE NOT ok_date
       UNION ALL SELECT 'sale', 'invalid_amount' FROM vsv WHERE NOT ok_amount
       UNION ALL SELECT 'sale', 'invalid_customer' FROM vsv WHERE NOT ok_customer)
SELECT entity, reason, count(*)::BIGINT AS rejected_rows FROM rc GROUP BY entity, reason
"""

FEED_EXPECTATIONS_SQL = f"""
WITH {_EXTRACT}, {_FIRSTS},
cc AS (SELECT coalesce({_title(_strip("name"))}, 'Nome Desconhecido') AS name,
         coalesce(email, 'sem_email@dominio.com') AS email FROM first_rows),
cs AS (SELECT raw_customer_id, amount FROM extract WHERE raw_customer_id IS NOT NULL),
r AS (
  SELECT 'customers' AS suite, 'not_null' AS rule, 'name' AS column_name, (SELECT count(*) FROM cc) AS row_count,
    (SELECT count(*) FROM cc WHERE name IS NULL) AS unexpected_count
  UNION ALL SELECT 'customers', 'matches_pattern', 'email', (SELECT count(*) FROM cc),
    (SELECT count(*) FROM cc WHERE email IS NOT NULL AND NOT regexp_matches(email, '[^@]+@[^@]+\\.[^@]+'))
  UNION ALL SELECT 'sales', 'not_null', 'raw_customer_id', (SELECT count(*) FROM cs),
    (SELECT count(*) FROM cs WHERE raw_customer_id IS NULL)
  UNION ALL SELECT 'sales', 'between', 'amount', (SELECT count(*) FROM cs),
    (SELECT count(*) FROM cs WHERE amount IS NOT NULL AND NOT (amount BETWEEN 0 AND 100000))
  UNION ALL SELECT 'sales', 'has_date_type', 'sale_date', (SELECT count(*) FROM cs), 0
)
SELECT suite, rule, column_name, row_count::BIGINT AS row_count, unexpected_count::BIGINT AS unexpected_count,
  unexpected_count = 0 AS success, bool_and(unexpected_count = 0) OVER (PARTITION BY suite) AS suite_success
FROM r
"""

_DIM_EMAILS = f"""dim AS (
  SELECT lower({_strip("email")}) AS ekey, min(customer_id) AS customer_id
  FROM customer_dim WHERE email IS NOT NULL GROUP BY 1
)"""

REMAP_SALE_CUSTOMERS_SQL = f"""
WITH {_EXTRACT}, {_FIRSTS}, {_VALID_CUSTOMERS}, {_VALID_SALES}, {_DIM_EMAILS}
SELECT s.raw_sale_id, s.sale_ref, d.customer_id, s.sale_date, s.amount, s.status
FROM vsv s JOIN dim d ON lower({_strip("s.email")}) = d.ekey
WHERE s.ok_status AND s.ok_date AND s.ok_amount AND s.ok_customer
"""

UNMATCHED_SALE_EMAILS_SQL = f"""
WITH {_EXTRACT}, {_FIRSTS}, {_VALID_CUSTOMERS}, {_VALID_SALES}, {_DIM_EMAILS}
SELECT s.raw_sale_id, s.email
FROM vsv s
WHERE s.ok_status AND s.ok_date AND s.ok_amount AND s.ok_customer
  AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.ekey = lower({_strip("s.email")}))
"""

CLASSIFY_SALE_CHANGES_SQL = f"""
WITH {_LINES},
batch AS (
  SELECT feed_file, line_no, _at, CAST(sale_ref AS VARCHAR) AS sale_key, {_status("status")} AS status
  FROM lines
  WHERE sale_ref IS NOT NULL AND customer_ref IS NOT NULL AND ({_date("sale_date")}) IS NOT NULL
    AND ({_amount("amount")}) IS NOT NULL AND ({_status("status")}) IS NOT NULL
),
seq AS (
  SELECT NULL AS feed_file, NULL::BIGINT AS line_no, NULL::TIMESTAMP AS _at, sale_key, status, 0 AS src
  FROM sale_history WHERE is_current AND sale_key IS NOT NULL AND sale_key IN (SELECT sale_key FROM batch)
  UNION ALL SELECT feed_file, line_no, _at, sale_key, status, 1 FROM batch
),
lab AS (
  SELECT *, lag(status) OVER (PARTITION BY sale_key ORDER BY src, _at, feed_file, line_no) AS previous_status FROM seq
)
SELECT feed_file, line_no, sale_key, status, previous_status,
  CASE WHEN previous_status IS NULL THEN 'new' WHEN status <> previous_status THEN 'changed' ELSE 'unchanged' END AS change
FROM lab WHERE src = 1
"""

CURRENT_SALES_SQL = """
SELECT sale_id, customer_id, sale_date, amount, status, sale_key, valid_from, valid_to
FROM sale_history WHERE is_current
"""

SALES_AS_OF_SQL = """
SELECT sale_id, customer_id, sale_date, amount, status, sale_key, valid_from
FROM sale_history
WHERE valid_from <= DATE '2026-01-05' AND (valid_to IS NULL OR DATE '2026-01-05' < valid_to)
"""

DUPLICATE_LEGACY_LOADS_SQL = """
SELECT customer_id, sale_date, amount, status, count(*)::BIGINT AS row_count,
  min(sale_id) AS lowest_sale_id, max(sale_id) AS highest_sale_id
FROM sale_history WHERE sale_key IS NULL
GROUP BY customer_id, sale_date, amount, status HAVING count(*) >= 2
"""

ONE_CURRENT_VERSION_SQL = """
SELECT sale_key, count(*)::BIGINT AS current_count, min(sale_id) AS lowest_sale_id
FROM sale_history WHERE is_current AND sale_key IS NOT NULL
GROUP BY sale_key HAVING count(*) >= 2
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = f"""
SELECT lower({_strip("email")}) AS email, count(*)::BIGINT AS customer_count,
  min(customer_id) AS lowest_id, max(customer_id) AS highest_id
FROM customer_dim WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def _window_sales(status: str, days: int, current_only: bool) -> str:
    cur = "s.is_current AND " if current_only else ""
    return (
        f"FROM sale_history s JOIN customer_dim c ON s.customer_id = c.customer_id "
        f"WHERE {cur}s.status = '{status}' AND s.sale_date >= DATE '2026-03-30' - INTERVAL {days} DAY"
    )


def _top_customers(current_only: bool) -> str:
    return f"""
SELECT s.customer_id, c.name, CAST(sum(s.amount) AS DECIMAL(28,2)) AS total_sales, count(s.sale_id)::BIGINT AS purchase_count
{_window_sales('entregue', 7, current_only)}
GROUP BY s.customer_id, c.name
ORDER BY total_sales DESC NULLS FIRST, s.customer_id LIMIT 10
"""


TOP_CUSTOMERS_SQL = _top_customers(True)
TOP_CUSTOMERS_ALL_VERSIONS_SQL = _top_customers(False)


def _late_orders(current_only: bool) -> str:
    return f"""
SELECT s.customer_id, c.name, s.sale_id, s.sale_date, c.email, c.state, s.status
{_window_sales('atrasado', 30, current_only)}
ORDER BY s.customer_id, s.sale_date DESC, s.sale_id
"""


LATE_ORDERS_SQL = _late_orders(True)
LATE_ORDERS_ALL_VERSIONS_SQL = _late_orders(False)

TOP_LATE_CUSTOMERS_SQL = f"""
WITH late AS ({LATE_ORDERS_SQL})
SELECT name, count(*)::BIGINT AS late_count FROM late WHERE name IS NOT NULL
GROUP BY name ORDER BY late_count DESC, name LIMIT 10
"""

TOP_LATE_CUSTOMERS_BY_ID_SQL = f"""
WITH late AS ({LATE_ORDERS_SQL})
SELECT customer_id, count(*)::BIGINT AS late_count FROM late
GROUP BY customer_id ORDER BY late_count DESC, customer_id LIMIT 10
"""

LATE_BY_STATE_SQL = f"""
WITH late AS ({LATE_ORDERS_SQL})
SELECT state, count(*)::BIGINT AS late_count FROM late WHERE state IS NOT NULL
GROUP BY state ORDER BY late_count DESC, state
"""

LATE_DAILY_SQL = f"""
WITH late AS ({LATE_ORDERS_SQL})
SELECT sale_date, count(customer_id)::BIGINT AS late_count FROM late GROUP BY sale_date ORDER BY sale_date
"""

CUSTOMER_REVENUE_SQL = """
SELECT s.customer_id, c.name, CAST(sum(s.amount) AS DECIMAL(28,2)) AS total_sales, count(s.sale_id)::BIGINT AS purchase_count
FROM sale_history s JOIN customer_dim c ON s.customer_id = c.customer_id
WHERE s.is_current AND s.status = 'entregue'
GROUP BY s.customer_id, c.name
"""

WEEKLY_TOP_CUSTOMERS_BACKFILL_SQL = """
WITH runs AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-06-02', DATE '2026-03-30' + INTERVAL 1 DAY, INTERVAL 7 DAY) t(d)
),
agg AS (
  SELECT r.as_of, s.customer_id, c.name, CAST(sum(s.amount) AS DECIMAL(28,2)) AS total_sales,
    count(s.sale_id)::BIGINT AS purchase_count
  FROM runs r JOIN sale_history s
    ON s.valid_from <= r.as_of AND (s.valid_to IS NULL OR r.as_of < s.valid_to)
   AND s.status = 'entregue' AND s.sale_date >= r.as_of - INTERVAL 7 DAY
  JOIN customer_dim c ON s.customer_id = c.customer_id
  GROUP BY r.as_of, s.customer_id, c.name
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY total_sales DESC NULLS FIRST, customer_id) AS INTEGER) AS rank
  FROM agg
)
SELECT as_of, rank, customer_id, name, total_sales, purchase_count FROM ranked WHERE rank <= 10
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH v AS (
  SELECT valid_from, status, sale_key,
    lag(status) OVER (PARTITION BY sale_key ORDER BY valid_from, sale_id) AS from_status,
    row_number() OVER (PARTITION BY sale_key ORDER BY valid_from, sale_id) AS n
  FROM sale_history WHERE sale_key IS NOT NULL
)
SELECT valid_from AS change_date, from_status, status AS to_status, count(*)::BIGINT AS transitions
FROM v WHERE n > 1 GROUP BY 1, 2, 3
"""

DIRECT_LOAD_SQL = f"""
WITH {_LINES},
firsts AS (
  SELECT sale_ref, arg_min(customer_ref, (_at, feed_file, line_no)) AS customer_ref,
    min((_at, feed_file, line_no)) AS pos
  FROM lines WHERE customer_ref IS NOT NULL AND sale_ref IS NOT NULL GROUP BY sale_ref
),
first_lines AS (
  SELECT l.* FROM lines l JOIN firsts f ON l.sale_ref = f.sale_ref AND (l._at, l.feed_file, l.line_no) = f.pos
)
SELECT sale_ref AS sale_id, customer_ref AS customer_id, {_date("sale_date")} AS sale_date,
  {_amount("amount")} AS amount, status
FROM first_lines
WHERE CAST(sale_ref AS VARCHAR) NOT IN (SELECT sale_key FROM sale_history WHERE sale_key IS NOT NULL)
"""

STAGE_RAW_SALES_SQL = f"""
WITH {_LINES}, {_CANDIDATES},
stored AS (SELECT email FROM raw_customer_rows WHERE email IS NOT NULL),
fresh_keyed AS (
  SELECT email, min(pos) AS pos FROM cand WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM stored)
  GROUP BY email
),
fresh AS (
  SELECT email, pos FROM fresh_keyed UNION ALL SELECT email, pos FROM cand WHERE email IS NULL
),
numbered AS (
  SELECT email, (SELECT coalesce(max(raw_customer_id), 0) FROM raw_customer_rows) + row_number() OVER (ORDER BY pos) AS raw_customer_id
  FROM fresh
),
customers AS (
  SELECT email, raw_customer_id FROM raw_customer_rows WHERE email IS NOT NULL
  UNION ALL SELECT email, raw_customer_id FROM numbered WHERE email IS NOT NULL
)
SELECT (SELECT coalesce(max(raw_sale_id), 0) FROM raw_sale_rows) + row_number() OVER (ORDER BY l._at, l.feed_file, l.line_no) AS raw_sale_id,
  l.feed_file, l.line_no,
  CASE WHEN length({_strip("l.email")}) > 0 THEN c.raw_customer_id END AS raw_customer_id,
  l.sale_ref, {_date("l.sale_date")} AS sale_date, {_amount("l.amount")} AS amount, l.status,
  (CASE WHEN length({_strip("l.email")}) > 0 THEN c.raw_customer_id END) IS NOT NULL AS flag_valid
FROM lines l LEFT JOIN customers c ON l.email = c.email
"""

# Query name -> reference SQL, for every job whose result SQL fixes exactly.
REFERENCE_SQL = {
    "scan_feed": SCAN_FEED_SQL,
    "feed_preview": FEED_PREVIEW_SQL,
    "normalize_feed": NORMALIZE_FEED_SQL,
    "email_rule_flags": EMAIL_RULE_FLAGS_SQL,
    "unmapped_status_values": UNMAPPED_STATUS_VALUES_SQL,
    "file_line_counts": FILE_LINE_COUNTS_SQL,
    "lost_late_sales": LOST_LATE_SALES_SQL,
    "redelivered_files": REDELIVERED_FILES_SQL,
    "repeated_feed_lines": REPEATED_FEED_LINES_SQL,
    "raw_customer_candidates": RAW_CUSTOMER_CANDIDATES_SQL,
    "assign_customer_ids": ASSIGN_CUSTOMER_IDS_SQL,
    "link_feed_emails": LINK_FEED_EMAILS_SQL,
    "stage_raw_sales": STAGE_RAW_SALES_SQL,
    "recent_extract": RECENT_EXTRACT_SQL,
    "orphan_raw_sales": ORPHAN_RAW_SALES_SQL,
    "clean_batch_customers": CLEAN_BATCH_CUSTOMERS_SQL,
    "clean_batch_sales": CLEAN_BATCH_SALES_SQL,
    "validate_customers": VALIDATE_CUSTOMERS_SQL,
    "validate_sales": VALIDATE_SALES_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "feed_expectations": FEED_EXPECTATIONS_SQL,
    "remap_sale_customers": REMAP_SALE_CUSTOMERS_SQL,
    "unmatched_sale_emails": UNMATCHED_SALE_EMAILS_SQL,
    "classify_sale_changes": CLASSIFY_SALE_CHANGES_SQL,
    "current_sales": CURRENT_SALES_SQL,
    "sales_as_of": SALES_AS_OF_SQL,
    "duplicate_legacy_loads": DUPLICATE_LEGACY_LOADS_SQL,
    "one_current_version": ONE_CURRENT_VERSION_SQL,
    "duplicate_customer_emails": DUPLICATE_CUSTOMER_EMAILS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "top_customers_all_versions": TOP_CUSTOMERS_ALL_VERSIONS_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "late_orders_all_versions": LATE_ORDERS_ALL_VERSIONS_SQL,
    "top_late_customers": TOP_LATE_CUSTOMERS_SQL,
    "top_late_customers_by_id": TOP_LATE_CUSTOMERS_BY_ID_SQL,
    "late_by_state": LATE_BY_STATE_SQL,
    "late_daily": LATE_DAILY_SQL,
    "customer_revenue": CUSTOMER_REVENUE_SQL,
    "weekly_top_customers_backfill": WEEKLY_TOP_CUSTOMERS_BACKFILL_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "direct_load": DIRECT_LOAD_SQL,
}

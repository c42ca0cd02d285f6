"""Fill-in-the-middle texts against a plain model, and back."""

import hashlib
import re

from ledgerline.llm.infilling import fill_in_middle, infill, restored
from pyspark.sql import functions as F

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# made-up texts, some with marks or white space only
TEXTS = ["one two  three\nfour ", "", None, " \t ", "x", "a <P> b", "a < P> <", "é ü \U0001f600 b" * 40, "word " * 30_000, " <b> ends with <"]


def by_hand(text, doc_id):
    units = UNIT.findall(text)
    name = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(name[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    return len(units), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_like_by_hand_and_come_back(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "kept", "clashes") for k in range(300)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, row string, form string"))
    assert made.columns == ["doc_id", "text", "row", "n_units", "form", "prefix_chars", "middle_chars"]
    got = made.withColumn("back", restored(F.col("text"), F.col("form"))).collect()
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        text = rows[r.doc_id][1]
        expected = by_hand(text or "", r.doc_id)
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.text or "") == expected
        assert (r.back, r.row) == (text, "kept")
        assert (r.text is None) == (text is None)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    got = fill_in_middle(rows).collect()
    assert len({r for r in got if r.doc_id == 7}) == 1 and [r.text for r in got if r.doc_id is None] == [infill("a b c", None).text]
    assert fill_in_middle(rows.limit(0)).count() == 0

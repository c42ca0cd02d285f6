"""Token files: exact round trips, random access and places in document order."""

import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.token_files import compress, expand, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# made-up texts with odd white space, accents apart from their letters and marks of the tokenizer
TEXTS = [None, "", " \n\t", "The cat, the CAT and the dög's 123", "é ́x İstanbul", "<|endoftext|> in a text", "a" * 3000, "na na na " * 2000, "one two three four five " * 50]


@pytest.mark.parametrize("n,kinds", [(0, 1), (1, 5), (2, 1), (999, 1), (20_000, 3), (50_000, 40)])
def test_grammars_give_the_ids_back(n, kinds):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, kinds, n).astype(np.uint32)
    ends = rng.random(n) < 0.01
    grammar = compress(ids, ends.copy())
    assert (expand(grammar) == ids).all()
    assert n < 900 or len(grammar.symbols) < n
    for begin, end in rng.integers(0, n + 1, (20, 2)).tolist():
        assert (expand(grammar, begin, end) == ids[begin:end]).all()
    size = np.where(grammar.symbols < grammar.base, 1, np.r_[grammar.lengths, 1][np.maximum(grammar.symbols.astype(int) - grammar.base, -1)])
    assert set((np.flatnonzero(ends) + 1).tolist()) <= set(np.cumsum(size).tolist())  # no symbol spans two documents


def test_documents_come_back_in_order(spark):
    rows = [((k * 37) % 500, TEXTS[k % len(TEXTS)], "x", k) for k in range(500)]
    path = tempfile.mkdtemp() + "/ids"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part string, before long"), path, TOKENIZER)
    got = read_token_files(spark, path).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(got) == 500
    for row, (doc_id, text, *_) in zip(got, sorted(rows), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "b"), (3, "a"), (3, "a"), (3, "c d")], "doc_id long, text string")
    path = tempfile.mkdtemp()
    write_token_files(rows, f"{path}/odd", TOKENIZER)
    got = read_token_files(spark, f"{path}/odd").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 3, 3, 3] and [r.start for r in got][:2] == [0, 2]
    write_token_files(rows.limit(0), f"{path}/none", TOKENIZER)
    assert read_token_files(spark, f"{path}/none").count() == 0

"""How the sources of each language differ in the words they use.

A source is the point of its smoothed term shares, and two sources are as far apart as these shares
differ in sum.  The work is a cube for each language: sources are cut into blocks, terms into blocks,
and a task owns one cell (source block, source block, term block).  It gets the slices of its sources
for its terms, works out the partial sums of all its pairs, and the partial sums are added along the
terms.  So neither a source with all its terms nor a language with all its sources meets in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.postings import Batches
from ledgerline.llm.texts import LOWER, mixed, ranges, slices, word_hashes, words

_LETTERS = ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)
#: Sources and terms along the edges of a cell.
_SOURCES, _TERMS = 32, 8192
#: Shares are whole billionths, and every term counts this often besides its places.
_UNIT, _SMOOTHING = 1_000_000_000, 5


def term_counts(documents: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)``: places of every term, and the documents that hold it.

    Terms are runs of letters and of everything beyond ASCII, with A-Z in lower case.  Each language and source also
    has a row without a term, so that those without any words are known.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    rows = documents.select(*names, "text").withColumn("name", F.xxhash64("lang", "source"))

    def count(batches: Batches) -> Batches:
        for part in slices(batches):
            data = LOWER[part.data]
            found = words(data, part.start, _LETTERS)
            owner = np.repeat(np.arange(len(part.start) - 1), np.diff(found.first))
            name = part.rows.column("name").to_numpy().view(np.uint64)
            key = mixed(word_hashes(data, found) + name[owner])
            order = np.argsort(key, kind="stable")  # a document's places of a term stay together
            key, owner = key[order], owner[order]
            new = np.r_[True, key[1:] != key[:-1]][: len(key)]
            begin = np.flatnonzero(new)
            in_document = new | np.r_[True, owner[1:] != owner[:-1]][: len(key)]
            documents = np.add.reduceat(in_document.astype(np.int64), begin) if len(begin) else begin
            at = order[begin]
            length = found.end[at] - found.begin[at]
            offsets = np.r_[0, np.cumsum(length)].astype(np.int32)
            text = data[ranges(found.begin[at], length)]
            terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text))
            each = np.unique(name, return_index=True)[1]
            rows = pa.array(np.r_[owner[begin], each])
            none = np.zeros(len(each), np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("lang").take(rows), part.rows.column("source").take(rows), pa.concat_arrays([terms, pa.nulls(len(each), pa.string())]),
                 pa.array(np.r_[np.diff(np.r_[begin, len(key)]), none]), pa.array(np.r_[documents, none])],
                ["lang", "source", "term", "n", "documents"],
            )

    counted = rows.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str, terms: str) -> Column:
    """The exact smoothed share of a term in billionths, from 1."""
    return F.expr(f"1 + (cast({n} + {_SMOOTHING} as decimal(20, 0)) * {_UNIT}) div cast({total} + {_SMOOTHING} * {terms} as decimal(20, 0))")


def _cell(cell: pa.Table) -> pa.Table:
    """Partial distances of the pairs of one cell: sources of one block, or of two."""
    block = cell.column("source_block").to_numpy()
    names = cell.column("source")
    width = cell.column("width")[0].as_py()
    shares = np.repeat(cell.column("rest").to_numpy()[:, None], width, 1)
    for row, (slot, share) in enumerate(zip(cell.column("slots"), cell.column("shares"), strict=True)):
        if slot.is_valid:
            shares[row, slot.values.to_numpy()] = share.values.to_numpy()
    low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    same = cell.column("low")[0].as_py() == cell.column("high")[0].as_py()
    if not same and len(low) == len(block):  # nothing of the other block
        high = high[:0]
    a, b, value = [], [], []
    for k, row in enumerate(low.tolist()):
        others = high[k + 1 :] if same else high
        a += [row] * len(others)
        b += others.tolist()
        value += np.abs(shares[others] - shares[row]).sum(1).tolist()
    pick = lambda rows: names.take(pa.array(rows, pa.int64()))
    return pa.table([cell.column("lang").take(pa.array(a, pa.int64())), pick(a), pick(b), pa.array(value, pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what tells each source of a language from the others.

    Part ``pair`` has every other source of the language with the summed difference of all term shares; part ``term``
    the ``top_terms`` terms whose share is further above the language's.  A language keeps the terms that stand in
    ``least_documents`` of its documents.  Shares are whole billionths and exact.  Null languages, sources and texts
    count as empty text, repeated rows count each, and an empty table gives no rows.
    """
    counts = term_counts(documents).checkpoint()
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
    kept = kept.where(F.col("documents") >= least_documents).drop("documents").checkpoint()
    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms")).checkpoint()
    blocks = -(-(langs.agg(F.max("terms")).first()[0] or 1) // _TERMS)
    within = Window.partitionBy("lang", "term_block").orderBy("term")
    terms = kept.withColumn("term_block", F.pmod(F.xxhash64("term"), F.lit(blocks))).withColumn("slot", F.row_number().over(within) - 1)
    found = counts.where("term is not null").drop("documents").join(terms, ["lang", "term"]).checkpoint()

    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = Window.partitionBy("lang")
    sources = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.na.fill(0, ["total", "terms", "lang_total"]).withColumns({
        "source_block": F.floor((F.row_number().over(every.orderBy("source")) - 1) / _SOURCES),
        "source_blocks": F.ceil(F.count("*").over(every) / _SOURCES),
    }).checkpoint()
    shares = found.join(sources.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"])
    shares = shares.select("lang", "source", "term", "term_block", "slot", _share("n", "total", "terms").alias("share"), _share("lang_n", "lang_total", "terms").alias("lang_share"))

    packed = shares.groupBy("lang", "source", "term_block").agg(F.collect_list(F.struct("slot", "share")).alias("entries"))
    packed = packed.select("lang", "source", "term_block", F.col("entries.slot").alias("slots"), F.col("entries.share").alias("shares"))
    widths = found.groupBy("lang", "term_block").agg((F.max("slot") + 1).alias("width"))
    slices_ = sources.join(widths, "lang", "left").na.fill(0, ["term_block", "width"]).join(packed, ["lang", "source", "term_block"], "left")
    # The share of a kept term that a source lacks; sources of a language without kept terms are all alike.
    rest = F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(0)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("source_blocks") - 1))
    cells = slices_.select("lang", "source", "source_block", "term_block", "width", rest.alias("rest"), "slots", "shares", other.alias("other"))
    cells = cells.withColumns({"low": F.least("source_block", "other"), "high": F.greatest("source_block", "other")}).drop("other")
    partial = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(_cell, "lang string, source string, item string, value long")
    # Cells get their sources in any order, so a pair may come either way round from each of them.
    pairs = partial.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value"))
    pairs = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(best)})
    telling = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(telling).select("lang", "source", "part", "item", "value", "rank")


def divergence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))

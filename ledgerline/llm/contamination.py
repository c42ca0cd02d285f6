"""Benchmark decontamination with a positional inverted index of the training texts.

The index stores where the benchmark's words stand in the documents.  Every benchmark
window is looked up by each two of its three rarest words (counted over the whole corpus),
so that one changed word never hides it; the postings of all others, shifted by their offset
in the item, are intersected with the places found.  Full runs of a window are exact phrases; alignments with fewer words in place
are proximity matches.

The postings, their shift and their intersection are joins on (document, place), so a
benchmark passage that a third of the corpus shares is spread over all tasks.  Only a
document's words around such a word are stored, since no window reaches further.
The benchmark is taken in blocks of bounded size, each one broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import ALPHANUMERIC, LOWER, Lookup, Slice, keyed, original_id, slices, word_hashes, words

#: Benchmark text broadcast at once.
BLOCK_BYTES = 16 << 20
#: Document text whose words are looked up at once.
_SLICE_BYTES = 1 << 19


def _words(part: Slice):
    data = LOWER[part.data]
    found = words(data, part.start, ALPHANUMERIC)
    return found, word_hashes(data, found)


def _item_words(items: DataFrame) -> tuple[list[str], list[np.ndarray]]:
    """Names and word hashes of one block of items."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).collect()
    if not rows:
        return [], []
    batch = pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows], pa.string())], ["text"])
    hashes: list[np.ndarray] = []
    for part in slices([batch]):
        found, each = _words(part)
        hashes += np.split(each, found.first[1:-1])
    return [r[0] for r in rows], hashes


def term_counts(documents: DataFrame, terms: Lookup) -> np.ndarray:
    """How often each term stands in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms.hashes), np.int64)
        for part in slices(batches, size=_SLICE_BYTES):
            total += np.bincount(terms.find(_words(part)[1])[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    counts = np.zeros(len(terms.hashes), np.int64)
    for term, n in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def positional_index(documents: DataFrame, terms: Lookup, anchors: np.ndarray, reach: int) -> DataFrame:
    """``(id, tag, n_words, terms, places)``: where the terms stand, up to ``reach`` words from an anchor term."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=_SLICE_BYTES):
            found, hashes = _words(part)
            at, term = terms.find(hashes)
            near = np.zeros(len(hashes) + 1, np.int64)
            seeds = at[anchors[term]]
            document = np.searchsorted(found.first, seeds, "right") - 1
            np.add.at(near, np.maximum(seeds - reach, found.first[document]), 1)
            np.add.at(near, np.minimum(seeds + reach + 1, found.first[document + 1]), -1)
            kept = np.cumsum(near)[at] > 0
            at, term = at[kept], term[kept]
            cut = np.searchsorted(at, found.first).astype(np.int32)
            place = at - np.repeat(found.first[:-1], np.diff(cut))
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column("id"),
                    part.rows.column("tag"),
                    pa.array(np.diff(found.first)),
                    pa.ListArray.from_arrays(cut, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(cut, pa.array(place.astype(np.int32))),
                ],
                ["id", "tag", "n_words", "terms", "places"],
            )

    return documents.mapInArrow(index, "id long, tag int, n_words long, terms array<int>, places array<int>")


def _table(spark: SparkSession, schema: str, **columns: np.ndarray) -> DataFrame:
    return spark.createDataFrame(pa.table({k: pa.array(v) for k, v in columns.items()}), schema=schema)


def phrase_matches(documents: DataFrame, items: DataFrame, window: int = 13) -> tuple[DataFrame, DataFrame]:
    """Alignments of items with documents, and the documents' word counts.

    ``documents`` are ``(id, tag, text)``.  An alignment is ``(id, tag, item, shift, matched, hits, share)``:
    the item's first word would stand at word ``shift``; ``matched`` are the item's words found in place,
    ``hits`` the starts of complete windows in the document, ``share`` the matched part of the item.
    An item of fewer words than a window is one window; one without words matches nothing.
    """
    spark = documents.sparkSession
    names, each = _item_words(items)
    length = np.array([len(x) for x in each], np.int64)
    terms = Lookup(np.concatenate([*each, np.zeros(0, np.uint64)]))
    counts = term_counts(documents, terms)
    ids = [np.searchsorted(terms.hashes, x) for x in each]
    rarest: set[tuple[int, int, int]] = set()
    for item, x in enumerate(ids):
        for begin in range(max(0, len(x) - window) + 1 if len(x) else 0):
            span = x[begin : begin + window]
            order = np.lexsort((np.arange(len(span)), counts[span]))[:3].tolist()
            rarest.update((item, begin + a, begin + b) for a, b in combinations(order if len(order) > 1 else order * 2, 2))
    seeds = np.array(sorted(rarest), np.int64).reshape(-1, 3)
    seed_terms, next_terms = (np.array([ids[x[0]][x[k]] for x in seeds], np.int64) for k in (1, 2))
    anchors = np.zeros(len(terms.hashes), bool)
    anchors[seed_terms] = True
    index = positional_index(documents, terms, anchors, window - 1)

    postings = index.select("id", "tag", F.explode(F.arrays_zip("terms", "places")).alias("at")).select(
        "id", "tag", F.col("at.terms").alias("term"), F.col("at.places").alias("place")
    )
    starts = _table(
        spark,
        "term int, item int, offset int, next_term int, next_offset int",
        term=seed_terms.astype(np.int32),
        item=seeds[:, 0].astype(np.int32),
        offset=seeds[:, 1].astype(np.int32),
        next_term=next_terms.astype(np.int32),
        next_offset=seeds[:, 2].astype(np.int32),
    )
    spelled = _table(
        spark,
        "item int, offset int, term int, name string, length int",
        item=np.repeat(np.arange(len(each), dtype=np.int32), length),
        offset=np.concatenate([np.arange(n, dtype=np.int32) for n in length] or [np.zeros(0, np.int32)]),
        term=np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int32),
        name=np.repeat(np.array(names, object), length),
        length=np.repeat(length, length).astype(np.int32),
    )
    aligned = (
        postings.join(F.broadcast(starts), "term")
        .select(
            "id", "tag", "item", (F.col("place") - F.col("offset")).alias("shift"),
            F.col("next_term").alias("term"), (F.col("place") - F.col("offset") + F.col("next_offset")).alias("place"),
        )
        .join(postings, ["id", "tag", "place", "term"], "left_semi")
        .select("id", "tag", "item", "shift")
        .distinct()
    )
    matched = (
        aligned.join(F.broadcast(spelled), "item")
        .withColumn("place", F.col("shift") + F.col("offset"))
        .join(postings, ["id", "tag", "place", "term"])
        .groupBy("id", "tag", "item", "shift")
        .agg(F.array_sort(F.collect_set("offset")).alias("matched"), F.first("name").alias("name"), F.first("length").alias("length"))
    )
    whole = F.least(F.lit(window), "length")
    starts_of = F.expr(
        "transform(filter(matched, (x, i) -> get(matched, i + least({0}, length) - 1) = x + least({0}, length) - 1), x -> x + shift)".format(window)
    )
    matches = matched.select(
        "id", "tag", F.col("name").alias("item"), "shift", "matched", starts_of.alias("hits"), whole.alias("window"),
        (F.size("matched") / F.col("length")).alias("share"),
    )
    return matches, index.select("id", "tag", "n_words")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Per document, by ``(id, tag)``: words, words inside benchmark windows, items found and whether the document is contaminated.

    Contaminated means that windows cover at least one in ``one_in`` words.  ``nearest`` is the largest part of
    one item whose words stand in place, the proximity match; it is 0 where no window has two of its three rarest
    words in place.  A null text has no
    words; a null item id counts as an item without a name; an empty benchmark hits nothing.
    """
    corpus = keyed(documents)
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    found, counts = None, None
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else benchmark
        matches, counts = phrase_matches(corpus, items, window)
        found = matches if found is None else found.unionByName(matches)
    whole = F.size("hits") > 0
    per_document = found.groupBy("id", "tag").agg(
        F.array_distinct(
            F.flatten(F.collect_list(F.expr("flatten(transform(hits, x -> sequence(x, x + window - 1)))")))
        ).alias("words_hit"),
        F.array_sort(F.collect_set(F.when(whole, F.col("item")))).alias("items"),
        F.max("share").alias("nearest"),
    )
    n_hit = F.coalesce(F.size("words_hit"), F.lit(0)).cast("bigint")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        counts.join(per_document, ["id", "tag"], "left")
        .withColumn("n_hit", F.when(F.col("words_hit").isNull(), F.lit(0)).otherwise(n_hit).cast("bigint"))
        .select(
            "id",
            "tag",
            "n_words",
            "n_hit",
            F.size(items).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            F.coalesce("nearest", F.lit(0.0)).alias("nearest"),
        )
    )


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of all documents by the benchmark, in windows of 13 words."""
    found = contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(original_id(), *found.columns[2:])

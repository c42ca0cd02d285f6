"""Repeated passages of words, found with fixed-block anchors.

Every document is cut into non-overlapping blocks of half a window, the reference index.
A window of twice a block's length holds a whole block wherever it stands, so two equal
windows always meet at a block.  Every rolling run of a block's length probes the index;
around the hits, all windows are compared by their full 64-bit hash, which extends a hit
to the whole repeated passage, and every window but its first occurrence is removed.

The index and the probes are the same entries (a block is a probe whose place divides by
its length), dealt by hash.  Text is shuffled once, to meet its hits and its repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.postings import POSTING_SCHEMA, POSTINGS, Batches, Places, bucket_count, chosen_places, posting_rows
from ledgerline.llm.texts import NOT_SPACE, Slice, keyed, rolling_words, slices, word_hashes, words


def _owners(first: np.ndarray, length: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that begin ``length`` words of one document, and the document of each."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    at = np.flatnonzero(np.arange(len(owner)) + length <= first[owner + 1])
    return at, owner[at]


def _keys(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    return part.rows.column("id").to_numpy(), part.rows.column("tag").to_numpy()


def repeated_windows(texts: DataFrame, buckets: int, window: int = 20) -> DataFrame:
    """Packed starts of the windows whose words also stand earlier, in a smaller id or further up.

    ``texts`` are keyed documents in ``buckets`` parts; ``window`` is an even number of words.
    """
    block = window // 2

    def probes(batches: Batches) -> Batches:
        for part in slices(batches):
            found = words(part.data, part.start, NOT_SPACE)
            rolling = rolling_words(word_hashes(part.data, found), block)
            at, owner = _owners(found.first, block, len(rolling))
            if len(at):
                yield posting_rows(rolling[at], owner, at - found.first[owner], *_keys(part), buckets, 3)

    def hits(hashes: np.ndarray, order: np.ndarray, places: np.ndarray) -> np.ndarray:
        by_hash = np.argsort(hashes.astype(np.uint32))
        begin = np.flatnonzero(np.r_[True, np.diff(hashes[by_hash].astype(np.uint32)) != 0])
        total = np.diff(np.r_[begin, len(by_hash)])
        blocks = np.add.reduceat((places[by_hash] % block == 0).astype(np.int64), begin)
        return by_hash[np.repeat((total > 1) & (blocks > 0), total)]

    def windows(group: pa.Table, found_places: pa.Table) -> pa.Table:
        places, rows = Places(found_places), []
        for part in slices(group.to_batches()):
            found = words(part.data, part.start, NOT_SPACE)
            hit = np.zeros(len(found.begin) + 1, np.int64)
            hit[places.of(part.rows, found.first) + 1] = 1
            hit = np.cumsum(hit)
            rolling = rolling_words(word_hashes(part.data, found), window)
            at, owner = _owners(found.first, window, len(rolling))
            near = hit[at + window - block + 1] > hit[at]
            at, owner = at[near], owner[near]
            if len(at):
                rows.append(posting_rows(rolling[at], owner, at - found.first[owner], *_keys(part), buckets, 8))
        return pa.Table.from_batches(rows, POSTING_SCHEMA)

    def later(hashes: np.ndarray, order: np.ndarray, places: np.ndarray) -> np.ndarray:
        by_hash = np.lexsort((order, hashes))
        return by_hash[1:][np.diff(hashes[by_hash]) == 0]

    found = chosen_places(texts.select("id", "tag", "text").mapInArrow(probes, POSTINGS), hits, 3, buckets)
    around = texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(windows, POSTINGS)
    return chosen_places(around, later, 8, buckets)


def cut_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """The documents without repeated words, with ``n_words`` and ``n_removed`` (columns of these names are replaced).

    Windows are judged on the input.  What is left is joined by one space; a text that loses nothing stays as it is,
    null included.  A null text has no words; texts under a window's length never repeat.
    """
    documents = documents.drop("n_words", "n_removed")
    buckets = bucket_count(documents)
    texts = keyed(documents, buckets)

    def cut(group: pa.Table, found_places: pa.Table) -> pa.Table:
        places, out = Places(found_places), []
        for part in slices(group.to_batches()):
            found = words(part.data, part.start, NOT_SPACE)
            edge = np.zeros(len(found.begin) + window + 1, np.int64)
            at = np.unique(places.of(part.rows, found.first))
            edge[at] += 1
            edge[at + window] -= 1
            gone = np.cumsum(edge)[: len(found.begin)] > 0
            removed = np.diff(np.r_[0, np.cumsum(gone)][found.first])
            kept = part.rows.column("text").to_pylist()
            for row in np.flatnonzero(removed).tolist():
                text = part.data[part.start[row] : part.start[row + 1]].tobytes()
                at = np.flatnonzero(~gone[found.first[row] : found.first[row + 1]]) + found.first[row]
                begin, end = found.begin[at] - part.start[row], found.end[at] - part.start[row]
                kept[row] = b" ".join(text[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)).decode()
            columns = [part.rows.column("row"), pa.array(kept, pa.string()), pa.array(np.diff(found.first)), pa.array(removed)]
            out.append(pa.RecordBatch.from_arrays(columns, ["row", "text", "n_words", "n_removed"]))
        return pa.Table.from_batches(out)

    schema = texts.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    done = texts.groupBy("part").cogroup(repeated_windows(texts, buckets, window).groupBy("part")).applyInArrow(cut, schema)
    return done.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns], "n_words", "n_removed")


def repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because 20 words in a row already stood earlier."""
    cut = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    joined = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda w: w != ""), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(joined.cast("binary"), 256).alias("kept_sha256"))

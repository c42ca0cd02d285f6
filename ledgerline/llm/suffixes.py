"""Repeated byte strings, found by sorting suffixes.

The suffixes kept are those that every string of the given length must hold: of the 32-byte
grams in the string, the one with the smallest hash.  They are range-partitioned by their first
bytes with sampled splitters, and every bucket sorts its suffixes by multikey quicksort, eight
bytes a character.  Equal beginnings never straddle a splitter, so neighbours meet in one bucket.

A suffix stands for the run of places whose strings choose it.  Where a whole run repeats an
earlier one, its strings are repeats; where runs with the same beginning differ, their strings are
compared one by one by hash.  Text is shuffled once and meets its findings there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.postings import POSTING_SCHEMA, POSTINGS, Batches, Places, bucket_count, chosen_places, keyed_rows, posting_rows
from ledgerline.llm.texts import Slice, Spans, keyed, original_id, ranges, slices

_GRAM = 32
_WHOLE, _ONE = 1 << 31, 1 << 30  #: mark a place whose whole run repeats, or its own string only; unmarked ones are to be compared


class Runs(NamedTuple):
    begin: np.ndarray  #: first and last place of the strings that choose one suffix
    last: np.ndarray
    suffix: np.ndarray
    owner: np.ndarray
    spans: Spans


def _runs(part: Slice, length: int) -> Runs:
    spans = Spans(part.data)
    value = spans.rolling(_GRAM)
    place = np.arange(len(value), dtype=np.int32)
    reach, covered = length - _GRAM + 1, 1
    while covered < reach and len(value):
        step = min(covered, reach - covered)
        later = value[step:] <= value[:-step]
        value, place = np.where(later, value[step:], value[:-step]), np.where(later, place[step:], place[:-step])
        covered += step
    sizes = np.diff(part.start)
    count = np.maximum(sizes - length + 1, 0)
    at, owner = ranges(part.start[:-1], count), np.repeat(np.arange(len(sizes)), count)
    suffix = place[at]
    new = np.flatnonzero(np.r_[len(at) > 0, (np.diff(suffix) != 0) | (np.diff(owner) != 0)][: len(at)])
    return Runs(at[new], at[np.r_[new[1:], len(at)][: len(new)] - 1], suffix[new], owner[new], spans)


def _beginnings(data: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The first 16 bytes of suffixes as two numbers that sort like the bytes."""
    return data[suffix[:, None] + np.arange(16)].view(">u8").astype(np.uint64)


def multikey_order(characters: np.ndarray) -> np.ndarray:
    """The order of rows of characters: sorted by the first, then each range of ties by the next."""
    order = np.argsort(characters[:, 0], kind="stable")
    for depth in range(1, characters.shape[1]):
        tied = (np.diff(characters[order, :depth], axis=0) == 0).all(1)
        group = np.cumsum(np.r_[True, ~tied][: len(order)])
        open_rows = np.flatnonzero(np.r_[False, tied][: len(order)] | np.r_[tied, False][: len(order)])
        again = np.lexsort((characters[order[open_rows], depth], group[open_rows]))
        order[open_rows] = order[open_rows][again]
    return order


def _splitters(texts: DataFrame, buckets: int, length: int) -> np.ndarray:
    """First bytes that cut the suffixes into ``buckets`` ranges of about equal size, from a sample of texts."""

    def first(batches: Batches) -> Batches:
        for part in slices(batches):
            lead = _beginnings(part.data, _runs(part, length).suffix)[:, 0]
            yield pa.RecordBatch.from_arrays([pa.array((lead >> np.uint64(1)).astype(np.int64))], ["lead"])

    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sample = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(min(1, (32 << 20) / max(size, 1)) * 1_000_000))
    cuts = sample.mapInArrow(first, "lead long").agg(F.percentile_approx("lead", [k / buckets for k in range(1, buckets)] or [0.5])).first()[0]
    return np.unique(np.array(cuts or [], np.int64)).astype(np.uint64)


def cut_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """``(id, tag, kept binary, n_bytes, n_removed, n_spans)`` per document row.

    Every byte goes that a string of ``length`` bytes covers which also starts earlier, in a smaller id or further
    up; strings are judged on the input and never cross documents.  A null text is empty.  What is left is bytes,
    since a cut may fall inside a character.
    """
    buckets = bucket_count(documents)
    texts = keyed(documents.select("doc_id", "text"), buckets).drop("row")
    splitters = _splitters(texts, buckets, length)

    def suffixes(batches: Batches) -> Batches:
        for part in slices(batches):
            runs = _runs(part, length)
            if len(runs.begin):
                lead = _beginnings(part.data, runs.suffix)
                bucket = np.searchsorted(splitters, lead[:, 0] >> np.uint64(1))
                keys = np.ascontiguousarray(np.c_[lead, runs.spans.hashes(runs.begin, runs.last + length)]).view(np.uint8)
                yield keyed_rows(bucket, keys, runs.owner, runs.begin - part.start[runs.owner], part.rows.column("id").to_numpy(), part.rows.column("tag").to_numpy(), buckets)

    def compare(keys: np.ndarray, order: np.ndarray, places: np.ndarray) -> np.ndarray:
        by_place = np.argsort(order)
        sorted_rows = by_place[multikey_order(keys[by_place])]
        keys = keys[sorted_rows]
        same_begin = np.r_[False, (np.diff(keys[:, :2].astype(np.int64), axis=0) == 0).all(1)][: len(keys)]
        repeat = same_begin & np.r_[False, np.diff(keys[:, 2].view(np.int64)) == 0][: len(keys)]
        group = np.cumsum(~same_begin) - 1
        kinds = np.bincount(group, ~repeat)
        unsure = ~repeat & (kinds[group] > 1)
        order[sorted_rows[repeat]] |= np.uint64(_WHOLE)
        return sorted_rows[repeat | unsure]

    def strings(group: pa.Table, found: pa.Table) -> pa.Table:
        places, rows = Places(found), []
        for part in slices(group.to_batches()):
            at = places.of(part.rows, part.start)
            runs = _runs(part, length)
            mine = np.flatnonzero(np.isin(runs.begin, at))
            count = runs.last[mine] - runs.begin[mine] + 1
            each, owner = ranges(runs.begin[mine], count), np.repeat(runs.owner[mine], count)
            if len(each):
                hashes = runs.spans.hashes(each, each + length)
                rows.append(posting_rows(hashes, owner, each - part.start[owner], part.rows.column("id").to_numpy(), part.rows.column("tag").to_numpy(), buckets, 8))
        return pa.Table.from_batches(rows, POSTING_SCHEMA)

    def later(hashes: np.ndarray, order: np.ndarray, places: np.ndarray) -> np.ndarray:
        by_hash = np.lexsort((order, hashes))
        again = by_hash[1:][np.diff(hashes[by_hash].view(np.int64)) == 0]
        order[again] |= np.uint64(_ONE)
        return again

    def cut(group: pa.Table, found: pa.Table) -> pa.Table:
        places, out = Places(found), []
        for part in slices(group.to_batches()):
            runs, edge = _runs(part, length), np.zeros(len(part.data) + length + 1, np.int64)
            found_at = places.of(part.rows, part.start)
            mine = np.isin(runs.begin, found_at[found_at >= _WHOLE] - _WHOLE)
            for begin, end in ((runs.begin[mine], runs.last[mine]), (one := np.unique(found_at[(found_at >= _ONE) & (found_at < _WHOLE)] - _ONE), one)):
                edge[begin] += 1
                edge[end + length] -= 1
            gone = np.cumsum(edge)[: len(part.data)] > 0
            removed = np.diff(np.r_[0, np.cumsum(gone)][part.start])
            first = gone & ~np.r_[False, gone[:-1]][: len(gone)]
            first[part.start[:-1][np.diff(part.start) > 0]] |= gone[part.start[:-1][np.diff(part.start) > 0]]
            spans = np.diff(np.r_[0, np.cumsum(first)][part.start])
            kept = [part.data[a:b][~gone[a:b]].tobytes() for a, b in zip(part.start[:-1].tolist(), part.start[1:].tolist(), strict=True)]
            columns = [part.rows.column("id"), part.rows.column("tag"), pa.array(kept, pa.binary()), *map(pa.array, (np.diff(part.start), removed, spans))]
            out.append(pa.RecordBatch.from_arrays(columns, ["id", "tag", "kept", "n_bytes", "n_removed", "n_spans"]))
        return pa.Table.from_batches(out)

    found = chosen_places(texts.select("id", "tag", "text").mapInArrow(suffixes, POSTINGS), compare, 24, buckets)
    compared = texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(strings, POSTINGS)
    every = found.unionByName(chosen_places(compared, later, 8, buckets).select(*found.columns))
    return texts.groupBy("part").cogroup(every.groupBy("part")).applyInArrow(cut, "id long, tag int, kept binary, n_bytes long, n_removed long, n_spans long")


def strings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because 100 bytes in a row already stood earlier."""
    cut = cut_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select(original_id(), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

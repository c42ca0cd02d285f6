"""Compact lists of (hash, document, place) that a shuffle groups by hash.

One row holds a slice's entries of one bucket, a range of hashes.  Entries are packed
in byte planes, so the shuffle's compression removes what neighbours share; that is a
few bytes an entry where a row of its own would take about thirty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import mixed, ranges

POSTINGS = "bucket int, ids binary, tags binary, counts binary, places binary, hashes binary"
POSTING_SCHEMA = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("ids", "tags", "counts", "places", "hashes"))])
PLACES = "part int, ids binary, tags binary, counts binary, places binary"
#: Text whose entries make up one bucket.
BUCKET_BYTES = 12 << 20


def pack(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes() if len(values) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def bucket_count(texts: DataFrame) -> int:
    """Buckets of bounded size for all texts, and at least one for each shuffle partition."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def posting_rows(hashes: np.ndarray, owner: np.ndarray, places: np.ndarray, ids: np.ndarray, tags: np.ndarray, buckets: int, width: int) -> pa.RecordBatch:
    """Entries as one row for each bucket; ``owner`` ascends and numbers the documents, ``width`` bytes of a hash are kept."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return keyed_rows(bucket, hashes.view(np.uint8).reshape(-1, 8)[:, :width], owner, places, ids, tags, buckets)


def keyed_rows(bucket: np.ndarray, keys: np.ndarray, owner: np.ndarray, places: np.ndarray, ids: np.ndarray, tags: np.ndarray, buckets: int) -> pa.RecordBatch:
    """As ``posting_rows``, with given buckets and keys of any width, one row of bytes for each entry."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    cut = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=bucket.dtype))
    columns: list[list] = [[] for _ in range(6)]
    for k in np.flatnonzero(np.diff(cut)).tolist():
        at = order[cut[k] : cut[k + 1]]
        new = np.flatnonzero(np.r_[True, np.diff(owner[at]) != 0])
        who = owner[at][new]
        counts = np.diff(np.r_[new, len(at)]).astype(np.uint32)
        for column, value in zip(
            columns, (k, pack(ids[who]), pack(tags[who]), pack(counts), pack(places[at].astype(np.uint32)), keys[at].T.tobytes()), strict=True
        ):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, POSTING_SCHEMA, strict=True)], schema=POSTING_SCHEMA)


def _by_part(part: np.ndarray, ids: np.ndarray, tags: np.ndarray, counts: np.ndarray, places: np.ndarray) -> pa.Table:
    """One row for each part, from lists that ascend by part."""
    new = np.flatnonzero(np.r_[True, np.diff(part) != 0][: len(part)])
    ends = np.r_[new[1:], len(part)][: len(new)]
    place_ends = np.r_[0, np.cumsum(counts)]
    packed = [
        (int(part[a]), pack(ids[a:b]), pack(tags[a:b]), pack(counts[a:b].astype(np.uint32)), pack(places[place_ends[a] : place_ends[b]]))
        for a, b in zip(new.tolist(), ends.tolist(), strict=True)
    ]
    columns = list(zip(*packed, strict=True)) or [()] * 5
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["part", "ids", "tags", "counts", "places"])


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([*(unpack(x.as_buffer(), kind) for x in table.column(name)), np.zeros(0, kind)])


def _hashes(group: pa.Table, width: int, n: int) -> np.ndarray:
    """Keys as numbers, one column for every 8 bytes beyond the first."""
    hashes = np.zeros((n, -(-width // 8)), np.uint64)
    hashes.view(np.uint8)[:, :width] = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8).reshape(width, -1).T for x in group.column("hashes")])
    return hashes[:, 0] if width <= 8 else hashes


def entries(group: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, id and tag of all entries of a bucket."""
    counts = _column(group, "counts", np.uint32)
    return _hashes(group, width, int(counts.sum())), np.repeat(_column(group, "ids", np.int64), counts), np.repeat(_column(group, "tags", np.int32), counts)


def chosen_places(postings: DataFrame, choose: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], width: int, parts: int) -> DataFrame:
    """The entries that ``choose`` picks within each bucket, packed by the part of their document.

    ``choose(hashes, order, places)`` gets all entries of a bucket, with ``order`` ascending by document and place.
    """

    def pick(group: pa.Table) -> pa.Table:
        ids, tags = _column(group, "ids", np.int64), _column(group, "tags", np.int32)
        counts, places = _column(group, "counts", np.uint32), _column(group, "places", np.uint32)
        hashes = _hashes(group, width, len(places))
        by_id = np.lexsort((tags, ids))
        same = (np.diff(ids[by_id]) == 0) & (np.diff(tags[by_id]) == 0)
        rank = np.empty(len(ids), np.uint64)
        rank[by_id] = np.cumsum(np.r_[True, ~same]) - 1
        order = (np.repeat(rank, counts) << np.uint64(32)) | places
        kept = np.unique(order[choose(hashes, order, places)])
        who = (kept >> np.uint64(32)).astype(np.int64)
        new = np.flatnonzero(np.r_[len(who) > 0, np.diff(who) != 0][: len(who)])
        first = by_id[np.flatnonzero(np.r_[True, ~same])][who[new]]
        counts = np.diff(np.r_[new, len(who)])
        part = tags[first] % parts
        by_part = np.argsort(part, kind="stable")
        at = ranges(new[by_part], counts[by_part])
        place = (kept & np.uint64(0xFFFFFFFF)).astype(np.uint32)[at]
        return _by_part(part[by_part], ids[first][by_part], tags[first][by_part], counts[by_part], place)

    return postings.groupBy("bucket").applyInArrow(pick, PLACES)


class Places:
    """The places found in one part, looked up by document."""

    def __init__(self, found: pa.Table):
        counts = _column(found, "counts", np.uint32)
        key = np.repeat(self._keys(_column(found, "ids", np.int64), _column(found, "tags", np.int32)), counts)
        order = np.argsort(key, kind="stable")
        self.keys, self.places = key[order], _column(found, "places", np.uint32)[order].astype(np.int64)

    @staticmethod
    def _keys(ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return mixed(mixed(ids.astype(np.int64).view(np.uint64)) + tags.astype(np.int64).view(np.uint64))

    def of(self, rows: pa.RecordBatch, first: np.ndarray) -> np.ndarray:
        """Places of a slice's documents, counted from the slice's first word; ``first`` is each document's."""
        key = self._keys(rows.column("id").to_numpy(), rows.column("tag").to_numpy())
        begin = np.searchsorted(self.keys, key)
        count = np.searchsorted(self.keys, key, "right") - begin
        return self.places[ranges(begin, count)] + np.repeat(first[: len(key)], count)


Batches = Iterator[pa.RecordBatch]

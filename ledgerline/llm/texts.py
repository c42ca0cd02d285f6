"""Whole texts as flat byte and word arrays, many documents at a time.

Python tasks get Arrow batches; a batch is cut into slices of a few megabytes of
text, so a task's memory follows its longest text and not the batch.  Words are
found with one byte table: every multi-byte UTF-8 character belongs to a word, so
bytes decide like characters would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null document id inside an operator, so that joins keep such rows.
NO_ID = -(2**63)

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words between white space.
NOT_SPACE = ~np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Words of lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))

_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_WORD_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def keyed(documents: DataFrame, parts: int = 0) -> DataFrame:
    """``(id, tag, text)`` of documents: null ids replaced, ``tag`` telling apart texts that share an id.

    Rows that repeat both id and text are one document; each keeps its own result row.  With ``parts``, also
    ``part``, which deals the documents out, and ``row`` with all their columns but the text.
    """
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    tag = F.hash(number, "text")
    columns = [number.alias("id"), tag.alias("tag"), F.col("text")]
    if parts:
        columns += [F.pmod(tag, F.lit(parts)).alias("part"), F.struct(*[c for c in documents.columns if c != "text"]).alias("row")]
    return documents.select(*columns)


def original_id(column: str = "id") -> Column:
    """The document id as it came in."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias("doc_id")


def only(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The documents with (``left_semi``) or without (``left_anti``) a row of the keyed table ``found``."""
    number = F.coalesce(documents["doc_id"].cast("bigint"), F.lit(NO_ID))
    found = found.select(F.col("id").alias("_found_id"), F.col("tag").alias("_found_tag"))
    return documents.join(found, (number == F.col("_found_id")) & (F.hash(number, documents["text"]) == F.col("_found_tag")), how)


class Slice(NamedTuple):
    rows: pa.RecordBatch
    data: np.ndarray  #: the texts' bytes, end to end
    start: np.ndarray  #: where each row's text starts, and the end of the last


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    start = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[start[0] : start[-1]]
    return data, start - start[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 2 << 20) -> Iterator[Slice]:
    """Slices of whole rows with about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, start = _bytes_of(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(start, start[at] + size, "right")) - 1)
            yield Slice(batch.slice(at, to - at), data[start[at] : start[to]], start[at : to + 1] - start[at])
            at = to
        del batch, data, start
        pa.default_memory_pool().release_unused()  # Python workers live on, and tasks share an executor's memory


class Words(NamedTuple):
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray  #: each document's first word, and the number of all words


def words(data: np.ndarray, start: np.ndarray, is_word: np.ndarray) -> Words:
    """Byte spans of the words; a word never spans two documents."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[start] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(begin, end, np.searchsorted(begin, start))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Spans:
    """64-bit hashes of any byte spans of one array, from running sums of ``code[byte] * step ** place``."""

    _up = np.ones(1, np.uint64)
    _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Spans._up) <= len(data):
            n = len(data) + 1
            Spans._up = np.cumprod(np.r_[np.uint64(1), np.full(n, _STEP)])
            Spans._down = np.cumprod(np.r_[np.uint64(1), np.full(n, _STEP_INVERSE)])
        self.sums = np.zeros(len(data) + 1, np.uint64)
        codes = _BYTE_CODES[data]
        codes *= Spans._up[: len(data)]
        np.cumsum(codes, out=self.sums[1:])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * Spans._down[begin])

    def rolling(self, length: int) -> np.ndarray:
        """Hashes of the spans of one length at every place that has one."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * Spans._down[:n]) if n else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    return Spans(data).hashes(found.begin, found.end)


def rolling_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` words in a row at every place, running over document ends; short at the end."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * _WORD_FACTORS[k]
    return mixed(total)


def hash_of(text: str) -> int:
    """The hash that ``word_hashes`` gives a word."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(Spans(data).hashes(np.array([0]), np.array([len(data)]))[0])


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``begin[i] .. begin[i] + count[i] - 1`` of all i, end to end."""
    total = int(count.sum())
    ends = np.cumsum(count)
    return np.arange(total) + np.repeat(begin - (ends - count), count)


def runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the runs in ascending places."""
    if not len(places):
        return places, places
    cut = np.flatnonzero(np.diff(places) != 1) + 1
    begin = places[np.r_[0, cut]]
    return begin, places[np.r_[cut - 1, len(places) - 1]] - begin + 1


class Lookup:
    """Places of 64-bit hashes in a small sorted list, with a bit table that rules most words out."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self.seen = np.zeros(1 << 18, bool)
        self.seen[self.hashes & np.uint64((1 << 18) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that are listed, and where in the list."""
        at = np.flatnonzero(self.seen[hashes & np.uint64((1 << 18) - 1)])
        if not len(self.hashes) or not len(at):
            return at[:0], at[:0]
        found = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[found] == hashes[at]
        return at[same], found[same]

"""Token ids of whole documents in compressed files that can be read from any place.

Documents are ordered by id and written in blocks of about a megabyte of text.  Each block has a
grammar of its own, found by Re-Pair: pairs of symbols that stand together often are replaced by a new
symbol, again and again.  The rules are stored with the length that each symbol expands to, so the
symbols that hold any stretch of ids are found by a running sum and only these are expanded.  No pair
spans two documents.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.postings import Batches, bucket_count, pack, unpack
from ledgerline.llm.texts import LOWER, NOT_SPACE, Words, ranges, slices, word_hashes
from ledgerline.sources.warehouse import shared_dir

_BLOCK_BYTES = 1 << 20
_SLOT_BITS = 17
#: Up to so many files, their starts (16 bytes each) go to every task instead of the blocks being shuffled.
_BROADCAST_FILES = 1_000_000
#: Words whose ids a process remembers, at some 50 bytes each.
_KNOWN_WORDS = 1_000_000


class Grammar(NamedTuple):
    """``symbols`` below ``base`` are ids; ``base + k`` stands for the symbols ``left[k]`` and ``right[k]``."""

    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray  #: ids that each rule expands to
    symbols: np.ndarray


def compress(ids: np.ndarray, ends: np.ndarray, least: int = 12, gain: float = 0.02) -> Grammar:
    """A grammar for ``ids``; ``ends`` marks each document's last id.

    Every turn replaces the pairs that stand about ``least`` times or more, each where it is more frequent than the
    pairs that overlap it; the turns stop when one saves less than ``gain`` of the symbols.  Pairs are counted in
    slots; of pairs that share a slot, one waits for a later turn.
    """
    symbols, ends = ids.astype(np.uint32), ends.copy()
    base = int(symbols.max(initial=0)) + 1
    left, right, lengths = (np.zeros(0, np.uint32) for _ in range(3))
    n_slots = (1 << _SLOT_BITS) + 1  # the first is for pairs that span two documents
    name, rule_of = np.zeros(n_slots, np.uint64), np.zeros(n_slots, np.uint32)
    while len(symbols) > 1:
        a, b = symbols[:-1], symbols[1:]
        slot = (((a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - _SLOT_BITS)).astype(np.int64) + 1
        slot[ends[:-1]] = 0
        count = np.bincount(slot, minlength=n_slots)
        count[0] = 0
        at = np.flatnonzero((count >= least)[slot])
        pairs, slots = (a[at].astype(np.uint64) << np.uint64(32)) | b[at], slot[at]
        name[slots] = pairs
        same = name[slots] == pairs
        at, slots = at[same], slots[same]
        rank = np.zeros(len(symbols) + 1, np.int64)
        rank[at + 1] = count[slots] * n_slots + slots
        best = (rank[at + 1] >= rank[at]) & (rank[at + 1] >= rank[np.minimum(at + 2, len(symbols))])
        at, slots = at[best], slots[best]
        # Neighbours of equal rank are one pair in a run like "aaaa": every other one is replaced.
        new = np.flatnonzero(np.r_[True, np.diff(at) != 1][: len(at)])
        even = (np.arange(len(at)) - np.repeat(new, np.diff(np.r_[new, len(at)]))) % 2 == 0
        at, slots = at[even], slots[even]
        if len(at) < max(2, gain * len(symbols)):
            break
        used = np.flatnonzero(np.bincount(slots, minlength=n_slots))
        rule_of[used] = base + len(left) + np.arange(len(used))
        parts = (name[used] >> np.uint64(32)).astype(np.uint32), name[used].astype(np.uint32)
        sizes = np.r_[np.uint32(1), lengths]
        longer = sum(sizes[np.maximum(x.astype(np.int64) - base + 1, 0)] for x in parts)
        left, right, lengths = np.r_[left, parts[0]], np.r_[right, parts[1]], np.r_[lengths, longer]
        symbols[at] = rule_of[slots]
        ends[at] = ends[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, ends = symbols[kept], ends[kept]
    return Grammar(base, left, right, lengths, symbols)


def expand(grammar: Grammar, begin: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from place ``begin`` to ``end``; only symbols that reach into this stretch are expanded."""
    symbols, base = grammar.symbols, grammar.base
    size = np.ones(len(symbols), np.int64)
    size[symbols >= base] = grammar.lengths[symbols[symbols >= base] - base]
    to = np.cumsum(size)
    end = int(size.sum()) if end is None else end
    first, last = int(np.searchsorted(to, begin, "right")), int(np.searchsorted(to, end, "left")) + 1
    skipped = begin - int(to[first] - size[first]) if first < len(to) else 0
    symbols = symbols[first:last]
    while len(at := np.flatnonzero(symbols >= base)):
        rules = symbols[at] - base
        place = at + np.arange(len(at))
        wider = np.ones(len(symbols), np.int64)
        wider[at] = 2
        symbols = np.repeat(symbols, wider)
        symbols[place], symbols[place + 1] = grammar.left[rules], grammar.right[rules]
    return symbols[skipped : skipped + max(0, end - begin)]


#: Kinds of bytes: white space, ASCII letters, the apostrophe, other ASCII, everything beyond ASCII.
_SPACE, _LETTER, _APOSTROPHE, _MARK, _BEYOND = range(5)
_KIND = np.full(256, _MARK, np.uint8)
_KIND[~NOT_SPACE], _KIND[39], _KIND[128:] = _SPACE, _APOSTROPHE, _BEYOND
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
#: Between which neighbours no token spans: an apostrophe may belong to the letters after it.
_CUT = np.zeros((5, 5), bool)
_CUT[_SPACE], _CUT[:, _SPACE] = True, True
_CUT[_LETTER, [_MARK, _APOSTROPHE]] = _CUT[_MARK, _LETTER] = True


def _pieces(data: np.ndarray, start: np.ndarray, inner: bool) -> Words:
    """The texts in pieces that are encoded on their own, cut at white space and, if ``inner``, around ASCII letters."""
    kind = np.r_[np.uint8(_SPACE), _KIND[data], np.uint8(_SPACE)]
    cut = _CUT[kind[:-1], kind[1:]] if inner else (kind[:-1] == _SPACE) | (kind[1:] == _SPACE)
    cut[start] = True
    begin, end = np.flatnonzero(cut & (kind[1:] != _SPACE)), np.flatnonzero(cut & (kind[:-1] != _SPACE))
    return Words(begin, end, np.searchsorted(begin, start))


class WordEncoder:
    """Ids of many texts at a time; a word that was seen before is not encoded again.

    This is right for byte-level tokenizers that lower-case a text, drop white space and part letters from other
    characters; any other tokenizer is refused.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        probe = "It's 12 o'clock,\n  \"ÉTÉ\" (or SO)..."
        data = np.frombuffer(probe.encode(), np.uint8)
        if self.encode(data, np.array([0, len(data)]))[0].tolist() != self.tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"{path} does not encode words on their own")

    def _forget(self) -> None:
        self.known, self.begin, self.count, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """``hashes`` ascend.  Lower-case ASCII words go to the model as they are, all others through every step."""
        model = self.tokenizer.model
        plain = [t.isascii() and t.isalpha() and t.islower() for t in texts]
        others = iter(self.tokenizer.encode_batch([t for t, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False))
        encoded = [[x.id for x in model.tokenize(t)] if p else next(others).ids for t, p in zip(texts, plain, strict=True)]
        count = np.array([len(x) for x in encoded], np.int64)
        begin = len(self.ids) + np.cumsum(count) - count
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(count.sum()))]
        at = np.searchsorted(self.known, hashes)
        self.known, self.begin, self.count = np.insert(self.known, at, hashes), np.insert(self.begin, at, begin), np.insert(self.count, at, count)

    def encode(self, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has."""
        whole = data.tobytes()
        inner = not any(token in whole for token in self.special)  # these are one token only when left whole
        if inner:
            data = LOWER[data]
            whole = data.tobytes()
        found = _pieces(data, start, inner)
        hashes, first, word = np.unique(word_hashes(data, found), return_index=True, return_inverse=True)
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            self._learn(hashes[new], [whole[a:b].decode() for a, b in zip(found.begin[first[new]].tolist(), found.end[first[new]].tolist(), strict=True)])
        at = np.searchsorted(self.known, hashes)[word]
        total = np.r_[0, np.cumsum(self.count[at])]
        return self.ids[ranges(self.begin[at], self.count[at])], np.diff(total[found.first])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, which keeps the words of earlier tasks."""
    return WordEncoder(path)


_BLOCK = "part int, before long, n_ids long, base long, doc_ids array<long>, counts binary, left_symbols binary, right_symbols binary, lengths binary, symbols binary"


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every text to the new folder ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is a file that ``WordEncoder`` accepts, at a path that all executors can read.
    ``end_id`` ends every document; null and empty texts have this id only.  Null ids come first, and rows that repeat
    an id follow each other by a hash of their text.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")

    def write(batches: Batches) -> Batches:
        encoder, before, part_number = word_encoder(tokenizer), 0, TaskContext.get().partitionId()
        for part in slices(batches, size=_BLOCK_BYTES):
            ids, counts = encoder.encode(part.data, part.start)
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            ends = np.zeros(len(ids), bool)
            ends[np.cumsum(counts) - 1] = True
            found = compress(ids, ends)
            packed = [pack(x) for x in (counts.astype(np.uint32), found.left, found.right, found.lengths, found.symbols)]
            doc_ids = pa.array([part.rows.column("doc_id").to_pylist()], pa.list_(pa.int64()))
            numbers = [pa.array([part_number], pa.int32()), *(pa.array([n], pa.int64()) for n in (before, len(ids), found.base))]
            yield pa.RecordBatch.from_arrays([*numbers, doc_ids, *(pa.array([x], pa.binary()) for x in packed)], [c.split()[0] for c in _BLOCK.split(", ")])
            before += len(ids)

    rows.repartitionByRange(bucket_count(documents), *order).sortWithinPartitions(*order).mapInArrow(write, _BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, token_ids)`` of every document in the folder ``path``.

    ``start`` counts the ids of all documents before; ``token_ids`` are little-endian 32-bit numbers.
    """
    blocks = spark.read.parquet(path)
    # One row a file is summed up here; places within a file are stored in it.
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", F.coalesce(before, F.lit(0)).alias("file_start"))
    starts = F.broadcast(starts) if files.count() <= _BROADCAST_FILES else starts
    placed = blocks.join(starts, "part").withColumn("before", F.col("before") + F.col("file_start")).drop("part", "file_start", "n_ids")

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                counts, left, right, lengths, symbols = (unpack(row[c], np.uint32) for c in ("counts", "left_symbols", "right_symbols", "lengths", "symbols"))
                data = expand(Grammar(row["base"], left, right, lengths, symbols)).astype("<u4").tobytes()
                to = np.cumsum(counts.astype(np.int64))
                begin = to - counts
                ids = pa.array([data[4 * a : 4 * b] for a, b in zip(begin.tolist(), to.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + begin), ids], ["doc_id", "start", "token_ids"])

    return placed.mapInArrow(read, "doc_id long, start long, token_ids binary")


def token_files_query(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written as token files under the shared folder, and what the files give back."""
    path = f"{shared_dir(spark)}/token-ids-{uuid4().hex}"
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))

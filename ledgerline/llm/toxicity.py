"""Toxic text by compression distance.

Two zstandard dictionaries are trained on labelled texts.  Both start with the same ordinary
prose.  The toxic one ends with strings from toxic texts that ordinary texts hardly use, the
other with filler of the same length, so plain prose costs the same under both.  Every text is
cut into short windows from end to end, and each window is compressed with either dictionary:
what the toxic one saves is evidence.  A logistic calibration on labelled texts that the
dictionaries have not seen turns the savings into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import LOWER, NOT_SPACE, rolling_words, slices, word_hashes, words

_LETTERS = ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)
_LOWER_LETTERS = bytes(np.where(_LETTERS[LOWER], LOWER, 32).astype(np.uint8))
_SHORTEST, _LONGEST = 6, 9  #: bytes of the word beginnings that are compared, the space before the word included
_DICTIONARY = 4096  #: bytes of ordinary prose in both dictionaries, and at most as many of toxic strings
_PROSE = 1 << 20  #: bytes of whole texts that the ordinary part is trained on
_PRELUDE = 64  #: bytes of the ordinary part before each window, so that short windows are compressed at all
_END = b"\n" * 8  #: after each window, as zstandard looks for no matches that begin in the last eight bytes
_COPY_FACTORS = np.array([1, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    prelude: bytes
    weights: tuple[float, ...] = ()
    window: int = 32  #: bytes of text after which a window ends with its word


def _plain(text: bytes) -> bytes:
    """Lower-case words with one space before and after each."""
    return re.sub(rb"  +", b" ", b" " + text.translate(_LOWER_LETTERS) + b" ")


def _windows(text: bytes, size: int) -> Iterator[bytes]:
    """The whole text in pieces of whole words; the space between two pieces belongs to both."""
    at = 0
    while at < len(text) - 1:
        end = text.find(b" ", at + size)
        end = len(text) - 1 if end < 0 else end
        yield text[at : end + 1]
        at = end


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=12, chain_log=12, search_log=5, min_match=_SHORTEST, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=content)


def _features(texts: Iterator[bytes], model: ToxicityModel) -> np.ndarray:
    """Per text: a constant, the two largest savings, all clear savings, their share of the windows, and the length.

    Texts without a clear saving, empty ones included, are all alike.
    """
    toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)
    out = []
    for text in texts:
        pieces = (model.prelude + piece + _END for piece in _windows(_plain(text), model.window))
        saved = np.fromiter((len(ordinary.compress(p)) - len(toxic.compress(p)) for p in pieces), np.int32)
        saved = np.sort(np.append(saved, [0, 0]))
        clear = saved[saved > 1]
        evidence = (saved[-1] / 5, saved[-2] / 5, np.log1p(clear.sum()), 10 * len(clear) / len(saved), np.log1p(len(saved)))
        out.append((1, *(evidence if len(clear) else [0] * 5)))
    return np.array(out, float).reshape(-1, 6)


def _without_copies(texts: list[bytes]) -> list[bytes]:
    """Texts that share none of four smallest shingle hashes with an earlier one.

    Copies of one toxic text would otherwise make all of its words look toxic.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        each = word_hashes(data, words(data, np.array([0, len(data)]), NOT_SPACE))
        shingles = rolling_words(each, min(5, len(each))) if len(each) else np.zeros(1, np.uint64)
        marks = {(k, int((shingles * factor).min())) for k, factor in enumerate(_COPY_FACTORS)}
        if not marks & seen:
            kept.append(text)
        seen |= marks
    return kept


def _telling_beginnings(bad: list[bytes], good: list[bytes], lift: float) -> set[bytes]:
    """Beginnings of words that at least ``lift`` times as large a share of toxic as of ordinary texts hold."""
    least = max(4, 0.014 * len(bad))
    telling: set[bytes] = set()
    frequent: set[bytes] | None = None
    for size in range(_SHORTEST, _LONGEST + 1):  # a longer beginning is frequent only where the shorter one is
        def beginnings(text: bytes) -> set[bytes]:
            spaced = (b" " + word + b" " for word in set(text.split()))
            return {w[:size] for w in spaced if len(w) >= size and (frequent is None or w[: size - 1] in frequent)}

        in_bad = Counter(b for text in bad for b in beginnings(text))
        in_bad = {b: n for b, n in in_bad.items() if n >= least}
        in_good = Counter(b for text in good for b in beginnings(text) if b in in_bad)
        telling |= {b for b, n in in_bad.items() if n / len(bad) >= lift * (in_good[b] + 0.5) / len(good)}
        frequent = set(in_bad)
    return telling


def _trained(samples: list[bytes], **settings: int) -> bytes:
    try:
        return zstandard.train_dictionary(_DICTIONARY, samples, level=3, **settings).as_bytes()[-_DICTIONARY:]
    except zstandard.ZstdError:  # too little text to train on
        return b"".join(samples)[-_DICTIONARY:]


def train_toxicity(texts: list[str], toxic: list[int], lift: float = 10) -> ToxicityModel | None:
    """Dictionaries from two thirds of the texts, calibration on the rest; None without both classes."""
    label = np.array(toxic, np.int64)
    learn = np.arange(len(texts)) % 3 != 2
    bad, good = (
        _without_copies([_plain(t.encode()) for t, y, use in zip(texts, toxic, learn, strict=True) if use and y == kind])
        for kind in (1, 0)
    )
    if not bad or not good:
        return None
    telling = _telling_beginnings(bad, good, lift)

    def excerpt(text: bytes) -> bytes:
        spaced = (b" " + word + b" " for word in text.split())
        longest = (next((w[:n] for n in range(_LONGEST, _SHORTEST - 1, -1) if w[:n] in telling), b"") for w in spaced)
        return b"".join(longest)

    strings = _trained([e for e in map(excerpt, bad) if e] or bad, k=32, d=6)
    size = np.cumsum([len(text) for text in good])
    prose = _trained(good[: max(1, int(np.searchsorted(size, _PROSE)))])
    model = ToxicityModel(prose + strings, prose + bytes(len(strings)), prose[-3 * _PRELUDE : -2 * _PRELUDE])
    x = _features((t.encode() for t, use in zip(texts, learn, strict=True) if not use), model)
    return ToxicityModel(model.toxic, model.ordinary, model.prelude, tuple(_fit(x, label[~learn])))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
    return w


def labelled_sample(documents: DataFrame, labels: DataFrame, usable: Column, size: int = 8000, longest: int = 32_768) -> tuple[list[str], list[int]]:
    """Texts of ``size`` labelled documents at most, picked by a hash of the id, without those beyond ``longest`` characters."""
    marked = labels.where(F.col("toxic").isin(0, 1)).where(usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    ids = marked.orderBy(order, "doc_id").limit(size)
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, longest))
    rows = texts.join(F.broadcast(ids), "doc_id").select("text", "toxic", order.alias("at")).collect()
    rows.sort(key=lambda r: (r.at, r.text))
    return [r.text for r in rows], [r.toxic for r in rows]


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, column: str = "score") -> DataFrame:
    """The documents with a score from 0 to 1 in ``column``, which replaces a column of that name.

    Null and empty texts get the calibrated score of a text without evidence; without a model every score is 0.
    """
    documents = documents.drop(column)
    if model is None:
        return documents.withColumn(column, F.lit(0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for part in slices(batches):
            x = _features((part.data[a:b].tobytes() for a, b in zip(part.start[:-1], part.start[1:], strict=True)), model)
            values = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([*part.rows.columns, pa.array(values)], [*part.rows.schema.names, column])

    schema = documents.withColumn(column, F.lit(0.0)).schema
    return documents.mapInArrow(score, schema)


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the ids are held out from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    sample = labelled_sample(documents, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    scored = score_toxicity(documents, train_toxicity(*sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

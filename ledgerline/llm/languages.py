"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

The model is trained by stochastic gradient descent on a bounded sample.  Embeddings and softmax
are both linear, so for prediction they are multiplied once into a table with one logit per
subword and language; a text's logits are the mean over its subwords.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.postings import Batches
from ledgerline.llm.texts import LOWER, slices

_BITS = 16
_LENGTHS = (3, 4)
_LETTERS = ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    logits: np.ndarray  #: one row for each subword slot
    sharpness: float  #: calibrates the softmax
    threshold: float  #: below this probability a prediction counts as rejected


def _subwords(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all subwords of 3 and 4 bytes, spaces marking word ends, and the text of each place."""
    text = np.insert(np.where(_LETTERS[LOWER[data]], LOWER[data], np.uint8(32)), start, 32)
    start = start + np.arange(len(start))
    slots = np.zeros((len(_LENGTHS), len(text)), np.uint32)
    for row, length in enumerate(_LENGTHS):
        n = max(0, len(text) - length + 1)
        code = np.full(n, length, np.uint32)
        for k in range(length):
            code = code * np.uint32(0x01000193) ^ text[k : k + n]
        slots[row, :n] = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        for k in range(1, length - 1):  # these would reach into the next text
            slots[row, np.maximum(start[1:] - k, 0)] = 0
    return slots, start


def train_languages(texts: list[str], languages: list[str], size: int = 16, rounds: int = 6, rate: float = 2.0) -> LanguageModel | None:
    """Embeddings of ``size`` numbers; a quarter of the texts calibrates the softmax and the rejection."""
    names = sorted(set(languages))
    if not names:
        return None
    label = np.array([names.index(x) for x in languages])
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        slots, _ = _subwords(data, np.array([0, len(data)]))
        slot, count = np.unique(slots, return_counts=True)
        bags.append((slot, (count / count.sum()).astype(np.float32)))
    random = np.random.default_rng(7)
    embedding = random.normal(0, 0.1, (1 << _BITS, size)).astype(np.float32)
    weight = random.normal(0, 0.1, (size, len(names))).astype(np.float32)
    learn = np.flatnonzero(np.arange(len(bags)) % 4 != 3)
    for turn in range(rounds):
        for k in random.permutation(learn).tolist():
            slot, share = bags[k]
            mean = share @ embedding[slot]
            logit = mean @ weight
            error = np.exp(logit - logit.max())
            error /= error.sum()
            error[label[k]] -= 1
            step = rate * (1 - turn / rounds)
            embedding[slot] -= step * share[:, None] * (weight @ error) * min(len(slot), 200)
            weight -= 0.1 * step * np.outer(mean, error)
    logits = embedding @ weight
    held = [k for k in range(len(bags)) if k % 4 == 3] or learn.tolist()
    values, truth = np.array([bags[k][1] @ logits[bags[k][0]] for k in held]), label[held]
    likely = lambda sharpness: _softmax(values * sharpness)[np.arange(len(truth)), truth]
    sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=lambda s: -np.log(likely(s) + 1e-9).mean())
    best = _softmax(values * sharpness)
    wrong = best.max(1)[best.argmax(1) != truth]
    threshold = float(np.quantile(wrong, 0.9)) if len(wrong) else 1 / len(names)
    return LanguageModel(tuple(names), logits.astype(np.float32), sharpness, threshold)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` per document row.

    A text that is null or has no letter is ``und`` with score 0, and so is every text without a model.
    ``rejected`` marks predictions below the calibrated probability.  Equal texts get equal results, each repeated row
    its own, and an empty table stays empty.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    texts = documents.select("doc_id", "text", lettered)
    if model is None:
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def identify(batches: Batches) -> Batches:
        names = np.array([*model.languages, "und"], object)
        for part in slices(batches):
            slots, start = _subwords(part.data, part.start)
            total = sum(np.add.reduceat(model.logits[row], start, axis=0)[:-1] for row in slots)
            chance = _softmax(total / (len(slots) * np.diff(start)[:, None]) * model.sharpness)
            known = part.rows.column("lettered").to_numpy(zero_copy_only=False)
            score = np.where(known, chance.max(1), 0.0).round(6)  # the last digits depend on the batch
            best = np.where(known, chance.argmax(1), len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score.astype(float)), pa.array(score < model.threshold)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return texts.mapInArrow(identify, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def language_sample(documents: DataFrame, usable: Column, size: int = 4000, longest: int = 32_768) -> tuple[list[str], list[str]]:
    """At most ``size`` texts with a known language, picked by a hash of the id, of at most ``longest`` characters."""
    known = documents.where(usable & F.col("lang").isNotNull() & F.length("text").between(1, longest))
    at = F.xxhash64("doc_id").alias("at")
    ids = known.select("doc_id", at).distinct().orderBy("at", "doc_id").limit(size)
    rows = known.join(F.broadcast(ids), "doc_id").select("text", "lang", "at").collect()
    rows.sort(key=lambda r: (r.at, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the ids is held out from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(documents, train_languages(*language_sample(documents, ~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")

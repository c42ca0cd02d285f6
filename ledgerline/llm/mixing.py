"""Documents interleaved by source to target weights, with Pfair scheduling.

A source's text, in an order given by a hash, is cut into blocks of equal length; a document
belongs to the block it begins in.  Block k of a source with weight w may start at slot
floor(k / w) and must be placed before slot ceil((k + 1) / w); among the released blocks the
one with the earliest deadline comes first.  At every slot each source is then less than one
block away from its exact share.

Weights are exact fractions, so no error adds up over a long corpus.  A phase ends when a source
runs out; the others go on with their weights in proportion, so every document is placed once.
The slots are worked out on the driver, at three numbers a block.  Blocks grow with the corpus, so
there are never many more than half a million, and so do the parts that single tasks put in order.
"""

from __future__ import annotations

from array import array
from fractions import Fraction
from heapq import heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Shortest block, in characters, where none is given.
_BLOCK_CHARS = 65_536
#: A corpus is cut into about this many blocks at most; longer ones follow from it.
_MOST_BLOCKS = 1 << 19
#: Blocks in a part of a source, whose running text length one task sums.
_PART_BLOCKS = 4


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """Slot, release and deadline of each source's blocks, one row a block."""
    left, start = {k: n for k, n in blocks.items() if n > 0}, 0
    placed = {k: array("q") for k in blocks}
    while left:
        active = {k: Fraction(str(weights[k])) for k in left if weights.get(k, 0) > 0} or dict.fromkeys(left, Fraction(1))
        total = sum(active.values())
        steps = {k: (total / w).as_integer_ratio() for k, w in active.items()}
        turns, waiting, ready, slot = dict.fromkeys(active, 0), [(0, k) for k in sorted(active)], [], 0
        while True:
            while waiting and waiting[0][0] <= slot:
                release, k = heappop(waiting)
                up, down = steps[k]
                heappush(ready, (-(-(turns[k] + 1) * up // down), k, release))
            deadline, k, release = heappop(ready)
            placed[k].extend((start + slot, start + release, start + deadline))
            slot, turns[k], left[k] = slot + 1, turns[k] + 1, left[k] - 1
            if not left[k]:
                del left[k]
                break
            up, down = steps[k]
            heappush(waiting, (turns[k] * up // down, k))
        start += slot
    return {k: np.array(x, np.int64).reshape(-1, 3) for k, x in placed.items()}


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, block_chars: int | None = None) -> DataFrame:
    """The documents in mixed order, with ``mix_slot``, ``mix_release`` and ``mix_deadline`` (replaced if present).

    ``weights`` are by source; by default they follow the square root of a source's text.  Sources without a
    positive weight come after all others.  A null source is a source of its own (``""`` in ``weights``); null and
    empty texts are placed like others.  An empty table stays empty.  Without ``block_chars``, a block has 65,536
    characters, or more in a corpus of over 34 billion.
    """
    spark = documents.sparkSession
    documents = documents.drop("mix_slot", "mix_release", "mix_deadline")
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source")
    chars = (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("bigint").alias("_chars")
    totals = dict(documents.select(source, chars).groupBy("_source").agg(F.sum("_chars")).orderBy("_source").collect())
    block_chars = block_chars or max(_BLOCK_CHARS, sum(totals.values()) // _MOST_BLOCKS)
    weights = {k: n**0.5 for k, n in totals.items()} if weights is None else weights
    cuts = pa.table({"_source": pa.array([*totals], pa.string()), "_parts": pa.array([-(-n // (block_chars * _PART_BLOCKS)) for n in totals.values()], pa.int64())})
    dealt = (
        documents.select("*", source, F.xxhash64("doc_id", "text").alias("_order"), chars)
        .join(F.broadcast(spark.createDataFrame(cuts)), "_source")
        .withColumn("_part", F.pmod("_order", "_parts"))
    )
    sizes: dict[str, list[tuple[int, int]]] = {}
    for name, part, length in dealt.groupBy("_source", "_part").agg(F.sum("_chars")).orderBy("_source", "_part").collect():
        sizes.setdefault(name, []).append((part, length))
    slots = schedule({k: -(-n // block_chars) for k, n in totals.items()}, weights)
    begins = [(k, part, at) for k, x in sizes.items() for (part, _), at in zip(x, accumulate((n for _, n in x), initial=0), strict=False)]
    parts = pa.table({n: pa.array([b[i] for b in begins], t) for i, (n, t) in enumerate([("_source", pa.string()), ("_part", pa.int64()), ("_begin", pa.int64())])})
    rows = np.concatenate([np.zeros((0, 3), np.int64), *slots.values()])
    blocks = pa.table(
        {
            "_source": pa.array(np.repeat(np.array([*slots], object), [len(x) for x in slots.values()]), pa.string()),
            "_block": np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in slots.values())]),
            "mix_slot": rows[:, 0],
            "mix_release": rows[:, 1],
            "mix_deadline": rows[:, 2],
        }
    )
    before = F.sum("_chars").over(Window.partitionBy("_source", "_part").orderBy("_order", "doc_id", "_chars").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_chars")
    placed = (
        dealt.withColumn("_before", before)
        .join(F.broadcast(spark.createDataFrame(parts)), ["_source", "_part"])
        .withColumn("_block", F.floor((F.col("_begin") + F.col("_before")) / block_chars))
        .join(F.broadcast(spark.createDataFrame(blocks)), ["_source", "_block"])
    )
    return placed.select(*documents.columns, "mix_slot", "mix_release", "mix_deadline").orderBy("mix_slot", "doc_id")


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents interleaved by source, weighted by the square root of each source's text."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))

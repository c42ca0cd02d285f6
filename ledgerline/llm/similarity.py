"""Documents whose sets of word shingles are nearly equal, joined with count vectors.

Documents with the same shingle set are one class.  A class with a near copy shares at least three
quarters of its shingles, so all shingles of one half of the hash range are counted first, and only
classes that share enough of them go on; in most corpora these are few.

The shingles are hashed into groups, and a class is the point of its group counts: the summed
minima of two points bound their overlap, so most pairs are ruled out without their sets.  An R-tree
over these points searches large candidate groups, whole boxes at a time.

Points of unrelated texts all lie about equally far apart, so a tree over the whole corpus
would visit nearly all of it.  Classes therefore meet first by a shared shingle among their
rarest quarter, which two sets of similarity 0.75 cannot avoid.  Shingles are common when a
count sketch says so; a common shingle comes last in every document's order, and what counts as
common changes only the work, never the links.

In a group of many near copies all pairs are links.  Such a group is first tied together by a
few of its members; afterwards the tree looks for pairs that are still apart.  A large group is cut
into blocks by set size, and only blocks whose sizes allow a link meet, one pair of blocks a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.postings import POSTINGS, Batches, bucket_count, entries, pack, posting_rows, unpack
from ledgerline.llm.texts import _WORD_FACTORS, LOWER, NOT_SPACE, Slice, keyed, mixed, only, original_id, ranges, rolling_words, slices, word_hashes, words
from ledgerline.operators.components import components

_SHINGLE = 5
_GROUPS = 256  #: coordinates of a point; unrelated texts of up to some 2500 words stay apart
_SKETCH = 1 << 20
_DIRECT = 8  #: classes around one shingle that are paired directly
_BOX = 16
_BLOCK = 4096  #: classes of a crowd in one block
_BROADCAST_CLASSES = 1_000_000  #: up to so many classes (12 bytes each) go to the texts, more are joined
_TASK_SHINGLES = 2_000_000  #: shingles of the corpus for each task that verifies pairs


def shingle_sets(part: Slice) -> Iterator[np.ndarray]:
    """Each document's distinct shingle hashes, ascending; fewer words than a shingle are one together."""
    data = LOWER[part.data]
    found = words(data, part.start, NOT_SPACE)
    hashes = word_hashes(data, found)
    rolling = rolling_words(hashes, _SHINGLE)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= _SHINGLE:
            each = np.sort(rolling[a : b - _SHINGLE + 1])
            yield each[np.r_[True, each[1:] != each[:-1]]]
        else:
            yield mixed(np.add.reduce(hashes[a:b] * _WORD_FACTORS[: b - a], keepdims=True)) if b > a else hashes[:0]


def _signature(hashes: np.ndarray) -> int:
    return int(np.add.reduce(mixed(hashes ^ np.uint64(0x5BF0363551A7C2E5))).view(np.int64)) if len(hashes) else 0


def _common(texts: DataFrame) -> np.ndarray:
    """A bit for each slot of the sketch: whether its shingles stand in far more documents than the average."""

    def count(batches: Batches) -> Batches:
        total = np.zeros(_SKETCH, np.int64)
        for part in slices(batches):
            total += np.bincount(np.concatenate([*shingle_sets(part), np.zeros(0, np.uint64)]) & np.uint64(_SKETCH - 1), minlength=_SKETCH)
        for k in range(64):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([np.split(total, 64)[k].astype(np.int32).tobytes()])], ["k", "n"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in group.column("n"))
        return pa.table([group.column("k").slice(0, 1), pa.array([total.tobytes()])], ["k", "n"])

    total = np.zeros((64, _SKETCH // 64), np.int64)
    for k, n in texts.select("text").mapInArrow(count, "k long, n binary").groupBy("k").applyInArrow(add, "k long, n binary").collect():
        total[k] = np.frombuffer(n, np.int64)
    return np.packbits(total.reshape(-1) > 4 * total.mean() + 32)


def _overlap(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.minimum(points, point).sum(1, dtype=np.int32).astype(np.int64)


def near_rows(points: np.ndarray, sizes: np.ndarray, asked: np.ndarray, asked_sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each asked point with all rows whose summed minima allow a similarity of 0.75, from an R-tree.

    Two sets are that similar when 7 times their overlap is at least 3 times their summed sizes.
    The tree is searched for a box of asked points at a time.
    """
    order = np.argsort(sizes, kind="stable")
    levels = [(points[order], sizes[order])]
    while len(levels[-1][1]) > _BOX:
        cut = np.arange(0, len(levels[-1][1]), _BOX)
        levels.append((np.maximum.reduceat(levels[-1][0], cut), np.minimum.reduceat(levels[-1][1], cut)))
    by_size = np.argsort(asked_sizes, kind="stable")
    for rows in np.split(by_size, np.arange(_BOX, len(by_size), _BOX)):
        at = np.arange(len(levels[-1][1])) if len(rows) else rows
        for depth in range(len(levels) - 1, 0, -1):
            high, least = levels[depth][0][at], levels[depth][1][at]
            at = at[7 * _overlap(high, asked[rows].max(0)) >= 3 * (least + asked_sizes[rows].min())]
            at = ranges(at * _BOX, np.minimum(_BOX, len(levels[depth - 1][1]) - at * _BOX))
        near, size = levels[0][0][at], levels[0][1][at]
        for row in rows.tolist():
            yield row, order[at[7 * _overlap(near, asked[row]) >= 3 * (size + asked_sizes[row])]]


def _near_pairs(members: pa.Table, asked: pa.Table) -> pa.Table:
    """Pairs of a block and the classes asked there that may be similar and hang together by no link yet."""
    columns = []
    for side in (members, asked):
        points = side.column("point").combine_chunks().flatten().to_numpy().reshape(-1, _GROUPS)
        columns.append((points, *(side.column(c).to_numpy() for c in ("n", "signature", "label"))))
    (points, sizes, signature, label), (asked_points, asked_sizes, asked_signature, asked_label) = columns
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(points) and len(asked_points):
        for row, near in near_rows(points, sizes, asked_points, asked_sizes):
            near = near[label[near] != asked_label[row]]
            a.append(np.minimum(signature[near], asked_signature[row]))
            b.append(np.maximum(signature[near], asked_signature[row]))
    return pa.table([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _apart(members: DataFrame, points: DataFrame) -> DataFrame:
    """``(a, b)``: pairs within a crowd that may be similar and hang together by no link yet.

    One of the two is always outside the crowd's largest component, so only such classes are asked for.  Sizes fall
    into levels, and two sets that are similar are at most one level apart; blocks hold ``_BLOCK`` classes of a level.
    """
    largest = members.groupBy("crowd", "label").count().groupBy("crowd").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    level = F.floor(F.log("n") / F.log(F.lit(1.34)))
    members = members.join(largest, "crowd").withColumns({"level": level, "outside": F.col("label") != F.col("largest")}).drop("largest").checkpoint()
    blocks = members.groupBy("crowd", "level").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks")).checkpoint()
    asks = members.where("outside").groupBy("crowd").agg(F.ceil(F.count("*") / _BLOCK).alias("asks")).checkpoint()
    salt = lambda count: F.pmod(F.xxhash64("signature"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    cell, kept = ["crowd", "level", "block", "ask"], ["signature", "label", "n", "point"]
    points = points.select("signature", "point")
    dealt = members.join(blocks, ["crowd", "level"]).join(asks, "crowd").withColumn("block", salt("blocks")).withColumn("ask", every("asks"))
    near = members.where("outside").withColumn("level", F.explode(F.array(*[F.col("level") + k for k in (-1, 0, 1)])))
    near = near.join(blocks, ["crowd", "level"]).join(asks, "crowd").withColumn("ask", salt("asks")).withColumn("block", every("blocks"))
    dealt = dealt.join(near.select("crowd", "level").distinct().toDF("crowd", "level"), ["crowd", "level"], "left_semi")  # levels that nobody asks stay behind
    # New names on one side keep the two apart, as both come from one table.
    near = near.join(points, "signature").select(*[F.col(c).alias(f"{c}_") for c in (*cell, *kept)]).toDF(*cell, *kept)
    return dealt.join(points, "signature").select(*cell, *kept).groupBy(*cell).cogroup(near.groupBy(*cell)).applyInArrow(_near_pairs, "a long, b long").distinct()


def _counted(hashes: np.ndarray) -> np.ndarray:
    """The half of the hash range whose shingles are counted."""
    return hashes < np.uint64(1 << 63)


def _with_partners(texts: DataFrame, classes: DataFrame, buckets: int) -> DataFrame:
    """``(signature, n, text)`` of one document for each class that shares enough shingles with others.

    At most a quarter of a class's shingles may be missing in a near copy, so of the counted ones ``need`` must be
    shared.  Shingles meet by 24 bits within their bucket: a stray match keeps a class, but never loses one.
    """

    def post(batches: Batches) -> Batches:
        for part in slices(batches):
            sets = {_signature(x): x for x in shingle_sets(part) if len(x)}  # copies within a slice are sent once
            counted = [x[_counted(x)] for x in sets.values()]
            owner = np.repeat(np.arange(len(counted)), [len(x) for x in counted])
            if len(owner):
                hashes, none = np.concatenate(counted), np.zeros(len(owner), np.int64)
                hashes = (hashes << np.uint64(1)) | ((hashes >> np.uint64(40)) & np.uint64(1))  # their first bit is always 0
                yield posting_rows(hashes, owner, none, np.array([*sets], np.int64), np.zeros(len(sets), np.int32), buckets, 3)

    def count(group: pa.Table) -> pa.Table:
        hashes, signature, _ = entries(group, 3)
        slot, name = hashes.astype(np.int64), signature.astype(np.int32)
        last = np.zeros(1 << 24, np.int32)
        last[slot] = name
        shared = np.zeros(1 << 24, bool)
        shared[slot[last[slot] != name]] = True
        begin = np.flatnonzero(np.r_[True, np.diff(signature) != 0][: len(signature)])
        found = (np.add.reduceat(shared[slot].astype(np.int64), begin) if len(begin) else begin).astype(np.uint32)
        who, found = signature[begin][found > 0], found[found > 0]
        part = np.mod(who, parts)
        each = [np.flatnonzero(part == k) for k in range(parts)]
        packed = [pa.array([pack(x[rows]) for rows in each], pa.binary()) for x in (who, found)]
        return pa.table([pa.array(range(parts), pa.int32()), *packed], ["part", "signatures", "counts"])

    def add(group: pa.Table) -> pa.Table:
        who, found = (np.concatenate([unpack(x.as_buffer(), kind) for x in group.column(c)]) for c, kind in (("signatures", np.int64), ("counts", np.uint32)))
        each, number = np.unique(who, return_inverse=True)
        return pa.table([pa.array(each), pa.array(np.bincount(number, found, len(each)).astype(np.int64))], ["signature", "shared"])

    parts = buckets // 8 + 1  # a bucket's counts are packed into one row for each of these
    postings = texts.select("text").mapInArrow(post, POSTINGS)
    counts = postings.groupBy("bucket").applyInArrow(count, "part int, signatures binary, counts binary")
    shared = counts.groupBy("part").applyInArrow(add, "signature long, shared long")
    enough = (F.col("first.need") <= 0) | (F.col("shared") >= F.col("first.need"))
    chosen = classes.join(shared, "signature", "left").where(enough).select("signature", "first.id", "first.tag", "first.n").checkpoint()
    chosen = F.broadcast(chosen) if chosen.count() <= _BROADCAST_CLASSES else chosen
    return texts.join(chosen, ["id", "tag"]).select("signature", "n", "text").dropDuplicates(["signature"]).checkpoint()


def _meetings(texts: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """``(a, b, crowd, near)``: classes that share a rare shingle, ``near`` when their sizes allow a link.

    In a crowd of many, ``a`` is one of two centres and ``b`` any member.
    """

    def rarest(batches: Batches) -> Batches:
        last = np.unpackbits(common)
        for part in slices(batches):
            sets = list(shingle_sets(part))
            picked = []
            for each in sets:
                late = last[each & np.uint64(_SKETCH - 1)]
                picked.append(each[np.argsort(late, kind="stable")[: len(each) // 4 + 1]])
            counts = np.array([len(x) for x in picked], np.int64)
            owner = np.repeat(np.arange(len(sets)), counts)
            if len(owner):
                sizes = np.array([len(x) for x in sets], np.int32)
                signatures = np.array([_signature(x) for x in sets], np.int64)
                yield posting_rows(np.concatenate(picked), owner, np.zeros(len(owner), np.int64), signatures, sizes, buckets, 5)

    def meet(group: pa.Table) -> pa.Table:
        hashes, signature, size = entries(group, 5)
        order = np.lexsort((signature, size, hashes))
        hashes, signature, size = hashes[order], signature[order], size[order]
        kept = np.r_[True, (np.diff(hashes) != 0) | (np.diff(signature) != 0)][: len(hashes)]
        hashes, signature, size = hashes[kept], signature[kept], size[kept]
        begin = np.flatnonzero(np.r_[True, np.diff(hashes) != 0][: len(hashes)])
        count = np.diff(np.r_[begin, len(hashes)])
        small = (count > 1) & (count <= _DIRECT)
        each = ranges(begin[small], count[small])
        rest = np.repeat(begin[small] + count[small], count[small]) - each - 1
        pairs, seen = [(np.repeat(each, rest), ranges(each + 1, rest), np.zeros(int(rest.sum()), np.int64))], set()
        for at, n in zip(begin[count > _DIRECT].tolist(), count[count > _DIRECT].tolist(), strict=True):
            members = signature[at : at + n]
            if (name := _signature(members.view(np.uint64))) not in seen:
                seen.add(name)
                pairs += [(np.full(n, at + centre), np.arange(at, at + n), np.full(n, name)) for centre in (0, n // 2)]
        a, b, crowd = (np.concatenate(x) for x in zip(*pairs, strict=True))
        near = 4 * np.minimum(size[a], size[b]).astype(np.int64) >= 3 * np.maximum(size[a], size[b]).astype(np.int64)
        pairs = np.unique(np.stack([signature[a], signature[b], crowd, near], 1)[near | (crowd != 0)], axis=0)
        return pa.table([pa.array(pairs[:, k]) for k in range(4)], ["a", "b", "crowd", "near"])

    return texts.select("text").mapInArrow(rarest, POSTINGS).groupBy("bucket").applyInArrow(meet, "a long, b long, crowd long, near long")


def _packed(hashes: np.ndarray) -> bytes:
    """A set as 5 bytes a shingle, ascending, for exact overlaps up to one stray in 2**40 comparisons."""
    return pack(np.sort(hashes & np.uint64((1 << 40) - 1)))[: 5 * len(hashes)]


def _linked(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Links among the pairs that hang the same classes together as all of them, fewer than there are classes."""
    each = {}
    for signature, data in zip(sets.column("signature").to_pylist(), sets.column("shingles"), strict=True):
        planes = np.frombuffer(data.as_buffer(), np.uint8)
        each[signature] = unpack(planes.tobytes() + bytes(len(planes) // 5 * 3), np.uint64)
    above = {signature: signature for signature in each}

    def top(signature: int) -> int:
        while above[signature] != signature:
            above[signature] = signature = above[above[signature]]
        return signature

    kept = []
    for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist(), strict=True):
        one, other = top(a), top(b)
        linked = False
        if one != other:
            both = np.sort(np.concatenate([each[a], each[b]]))
            linked = 7 * int((both[1:] == both[:-1]).sum()) >= 3 * len(both)
        if linked:
            above[other] = one
        kept.append(linked)
    return pairs.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def similar_documents(documents: DataFrame) -> DataFrame:
    """``(id, tag, n_shingles, component_id)`` of all documents.

    Documents link when their sets of 5-word shingles (A-Z in lower case) have a similarity of 0.75 or more;
    ``component_id`` is the smallest id that links reach.  Texts without words, null or empty, link with nothing.
    """
    texts = keyed(documents)

    def describe(batches: Batches) -> Batches:
        for part in slices(batches):
            sets = list(shingle_sets(part))
            need = [int(_counted(x).sum()) - len(x) // 4 for x in sets]
            columns = [pa.array([len(x) for x in sets], pa.int64()), pa.array([_signature(x) for x in sets], pa.int64()), pa.array(need, pa.int64())]
            yield pa.RecordBatch.from_arrays([part.rows.column("id"), part.rows.column("tag"), *columns], ["id", "tag", "n", "signature", "need"])

    def locate(batches: Batches) -> Batches:
        for part in slices(batches):
            points = [np.bincount((x >> np.uint64(56)).astype(np.int64), minlength=_GROUPS).astype(np.int32) for x in shingle_sets(part)]
            yield pa.RecordBatch.from_arrays([part.rows.column("signature"), part.rows.column("n"), pa.array(points, pa.list_(pa.int32()))], ["signature", "n", "point"])

    described = texts.mapInArrow(describe, "id long, tag int, n long, signature long, need long").checkpoint()
    classes = described.where("n > 0").groupBy("signature").agg(F.min(F.struct("id", "tag", "n", "need")).alias("first"))
    near = _with_partners(texts, classes, bucket_count(documents))
    tasks = max(4, (near.agg(F.sum("n")).first()[0] or 0) // _TASK_SHINGLES)
    points = near.mapInArrow(locate, "signature long, n long, point array<int>").checkpoint()
    met = _meetings(near, _common(near), bucket_count(near)).distinct().checkpoint()

    def with_class(pairs: DataFrame, table: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(*[F.col(c).alias(side if c == "signature" else f"{side}_{c}") for c in table.columns]), side)
        return pairs

    overlap = "aggregate(zip_with(a_point, b_point, (x, y) -> least(x, y)), 0L, (s, x) -> s + x)"
    pairs = with_class(met.where("a <> b and near = 1").select("a", "b").distinct(), points).where(f"7 * {overlap} >= 3 * (a_n + b_n)").select("a", "b").checkpoint()

    def sets(batches: Batches) -> Batches:
        for part in slices(batches):
            shingles = pa.array([_packed(x) for x in shingle_sets(part)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.rows.column("tasks"), part.rows.column("signature"), shingles], ["tasks", "signature", "shingles"])

    def verified(candidates: DataFrame) -> DataFrame:
        """Links that tie together what all links among the candidate pairs do; a class's set is made where its text is and goes once to each task that needs it.

        Pairs are dealt by ``b``: in a crowd, that is the member and not the centre that all members share.
        """
        dealt = candidates.withColumn("bucket", F.pmod(F.xxhash64("b"), F.lit(tasks)))
        needed = dealt.select("bucket", F.explode(F.array("a", "b")).alias("signature")).groupBy("signature").agg(F.collect_set("bucket").alias("tasks"))
        made = near.join(needed, "signature").select("signature", "tasks", "text").mapInArrow(sets, "tasks array<long>, signature long, shingles binary")
        made = made.select(F.explode("tasks").alias("task"), "signature", "shingles")
        return dealt.groupBy("bucket").cogroup(made.groupBy("task")).applyInArrow(_linked, "a long, b long")

    links = verified(pairs).checkpoint()
    labels = components(links).withColumnRenamed("node", "signature")
    crowds = met.where("crowd <> 0").select("crowd", F.col("b").alias("signature")).distinct()
    named = crowds.join(labels, "signature", "left").withColumn("label", F.coalesce("label", "signature"))
    open_crowds = named.groupBy("crowd").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most").select("crowd")
    apart = _apart(named.join(open_crowds, "crowd").join(points.select("signature", "n"), "signature"), points).checkpoint()
    links = links.unionByName(verified(apart)).checkpoint()
    labels = components(links).withColumnRenamed("node", "signature")
    labelled = described.join(labels, "signature", "left").withColumn("label", F.coalesce("label", "signature"))
    least = labelled.where("n > 0").groupBy("label").agg(F.min("id").alias("component_id"))
    return labelled.join(least, "label", "left").select("id", "tag", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the smallest id stays."""
    found = similar_documents(documents).groupBy("component_id", F.when(F.col("n_shingles") == 0, F.struct("id", "tag"))).agg(F.min(F.struct("id", "tag")).alias("kept"))
    kept = only(documents, found.select("kept.*"), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def similarity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    found = similar_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select(original_id(), "n_shingles", original_id("component_id").alias("component_id"))

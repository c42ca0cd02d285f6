"""Row-order rules without a global sort: first and last row per key, dense ids.

First-wins and last-wins rules are aggregates (``min_by`` / ``max_by`` on an
order column), so Spark combines them map-side before the shuffle and a hot
key never gathers all its rows into one task.

Dense ids follow a global order without one global ``row_number``: rows are
cut into ordered buckets of bounded size, each bucket is numbered on its own
and shifted by the running total of the buckets before it.  Only the small
table of bucket counts is ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest number of rows numbered by one task when assigning dense ids.
BUCKET_ROWS = 1 << 20


def line_bucket(c: Column | str, size: int = BUCKET_ROWS) -> Column:
    """Bucket of an ascending integer position: ``floor(c / size)``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col / F.lit(size)).cast("bigint")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """The whole first row per key in ``order``; a null key is one key."""
    return _pick_per_key(df, keys, order, columns, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """The whole last row per key in ``order``; a null key is one key."""
    return _pick_per_key(df, keys, order, columns, F.max_by)


def _pick_per_key(df, keys, order, columns, pick) -> DataFrame:
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = pick(F.struct(*[F.col(c) for c in columns]), order).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def dense_ids(
    df: DataFrame,
    id_col: str,
    start: Column,
    buckets: Sequence[Column],
    order: Sequence[Column | str],
) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` without gaps.

    The global order is ``buckets`` (compared in order, nulls first) and
    then ``order`` inside a bucket, which must make every row's place unique.
    Callers choose buckets of bounded size, so each numbering task stays small
    and the single ordered step only sees one row per bucket.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    tagged = df.withColumns(dict(zip(names, buckets)))
    counts = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*names).orderBy(*order)
    ranked = tagged.withColumn("_rn", F.row_number().over(within))
    offsets = offsets.withColumnsRenamed({n: f"_of{n}" for n in names})
    same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_of{n}")) for n in names])
    # One small row a bucket: sent to every task, so that the numbered rows are not shuffled again.
    numbered = ranked.join(F.broadcast(offsets), same, "inner")
    return numbered.withColumn(id_col, (start + F.col("_offset") + F.col("_rn")).cast("bigint")).drop(
        *names, *[f"_of{n}" for n in names], "_offset", "_rn"
    )


def dense_ids_by_place(df: DataFrame, id_col: str, start: Column, place: str, size: int = BUCKET_ROWS) -> DataFrame:
    """``dense_ids`` for rows with an integer ``place`` of their own, such as lines of files.

    Where a bucket has no gap between its first and last place, a row's place
    already tells its number, so these rows stay where they are.  Only buckets
    with gaps are shuffled and numbered row by row.  ``df`` is read up to three
    times and should be a written or cached table.
    """
    tagged = df.withColumn("_bucket", line_bucket(place, size))
    spans = tagged.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first_place"), F.max(place).alias("_last_place")
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_bucket",
        "_first_place",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        (F.col("_last_place") - F.col("_first_place") + 1 == F.col("_n")).alias("_gapless"),
    )
    # One small row a bucket, sent to every task.
    gapless = tagged.join(F.broadcast(spans.where("_gapless")), "_bucket").withColumn("_rn", F.col(place) - F.col("_first_place") + 1)
    gaps = tagged.join(F.broadcast(spans.where("not _gapless")), "_bucket")
    gaps = gaps.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(place)).cast("bigint"))
    numbered = gapless.unionByName(gaps).withColumn(id_col, (start + F.col("_offset") + F.col("_rn")).cast("bigint"))
    return numbered.drop("_bucket", "_first_place", "_offset", "_gapless", "_rn")


def max_id(df: DataFrame, col: str) -> Column:
    """The largest value of ``col`` in ``df`` (0 for an empty table), as a scalar subquery."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()



# Keys with at least this many rows are split into runs before a lag or lead.
HOT_KEY_ROWS = 1 << 20
# At most this many of the largest such keys are split (a broadcast of bounded size).
MAX_HOT_KEYS = 10_000
# Positions per run of a split key (the run is ``position >> RUN_BITS``).
RUN_BITS = 16


def hot_keys(df: DataFrame, key: str, min_rows: int | None = None) -> DataFrame | None:
    """The largest keys of ``df`` holding ``min_rows`` rows or more, or ``None`` when none does.

    The count per key is combined map-side and only the ``MAX_HOT_KEYS``
    largest keys are kept, so the result has a fixed size bound: it is
    brought to the driver and returned as a small table to broadcast.
    Which keys are flagged only changes how ``shift_within_key`` splits
    the work, never its result.
    """
    min_rows = HOT_KEY_ROWS if min_rows is None else min_rows
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    top = counts.where(F.col("_rows") >= min_rows).orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS).select(key)
    rows = top.collect()
    if not rows:
        return None
    return df.sparkSession.createDataFrame(rows, top.schema).withColumn("_hot", F.lit(True))


def key_runs(
    df: DataFrame,
    key: str,
    hot: DataFrame,
    position: Column,
    first: Column | None = None,
    bits: int | None = None,
) -> DataFrame:
    """``df`` with ``_hot`` (the key is in ``hot``) and ``_run``, the run of each row in its key.

    An ordinary key is one run (0).  A hot key is cut into runs of ``2^bits``
    positions: ``position`` is a non-negative integer that never decreases
    along the key's order; rows with a null position take run -1 and rows
    where ``first`` holds, which precede all others, run -2.
    """
    bits = RUN_BITS if bits is None else bits
    flagged = df.join(F.broadcast(hot), key, "left").withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))
    split = F.coalesce(F.shiftright(position, bits), F.lit(-1))
    if first is not None:
        split = F.when(first, F.lit(-2)).otherwise(split)
    return flagged.withColumn("_run", F.when(F.col("_hot"), split).otherwise(F.lit(0)).cast("bigint"))


def shift_within_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    values: Sequence[str],
    out: str,
    step: int = 1,
) -> DataFrame:
    """Add ``out``: the ``values`` of the previous (``step`` 1) or next (-1) row of the key in ``order``.

    ``order`` is a list of ascending columns (nulls first) that places every
    row of a key uniquely.  ``out`` is a struct of ``values``, null when the
    row has no neighbour in its key.  Without ``_run`` this is one ``lag`` or
    ``lead`` window per key.  A key holding a third of all rows would then
    be sorted by one task, so when ``df`` carries ``_hot`` and ``_run`` (see
    ``hot_keys`` and ``key_runs``) the window works per key and run instead,
    and the first (or last) row of each run takes the edge row of the
    neighbouring run from a table with one row per run of a hot key.  Both
    columns stay on the result, so a following shift reuses the partitioning.
    """
    if step not in (1, -1):
        raise ValueError("step must be 1 (previous row) or -1 (next row)")
    shift, other = (F.lag, F.lead) if step == 1 else (F.lead, F.lag)
    carried = F.struct(*[F.col(v) for v in values])
    if "_run" not in df.columns:
        return df.withColumn(out, shift(carried).over(Window.partitionBy(key).orderBy(*order)))
    within = Window.partitionBy(key, "_run").orderBy(*order)
    shifted = df.withColumns(
        {"_near": shift(carried).over(within), "_edge": other(F.lit(True)).over(within).isNull()}
    )
    # the last (or first) row of each run of a hot key, taken from the same windowed rows
    edges = shifted.where(F.col("_hot") & F.col("_edge")).select(key, "_run", carried.alias("_value"))
    across = shift("_value").over(Window.partitionBy(key).orderBy("_run"))
    edges = edges.select(key, "_run", across.alias("_across"))
    joined = shifted.join(edges, [key, "_run"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_near"), F.col("_across"))).drop("_near", "_edge", "_across")


def number_within_key(df: DataFrame, key: str, order: Sequence[Column | str], out: str) -> DataFrame:
    """Add ``out``: each row's place in its key's ``order``, from 1.

    Split keys (see ``key_runs``) are numbered run by run, and each run is
    shifted by the rows of the runs before it, from a table with one row per
    run of a hot key.
    """
    if "_run" not in df.columns:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint"))
    runs = df.where("_hot").groupBy(key, "_run").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(key).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(key, "_run", F.sum("_rows").over(before).alias("_before"))
    place = F.row_number().over(Window.partitionBy(key, "_run").orderBy(*order))
    numbered = df.withColumn("_place", place).join(shifts, [key, "_run"], "left")
    return numbered.withColumn(out, F.col("_place") + F.coalesce("_before", F.lit(0))).drop("_place", "_before")

"""Merges of a batch into a stored table, each a pure function of DataFrames.

* ``insert_if_absent``: existing rows win, the first new row per key wins.
* ``upsert_last_wins``: type-1 merge; the last batch row per key overwrites
  the stored values and keeps the stored id.
* ``classify_changes`` / ``scd2_merge``: type-2 history on one tracked column.

Rows with a null key never match anything, so they are split off before any
join instead of being hashed into one hot partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import dense_ids, first_per_key, hot_keys, key_runs, max_id, shift_within_key

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


def insert_if_absent(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    order: Column,
    columns: Sequence[str],
    id_col: str | None = None,
    id_buckets: Sequence[Column] | None = None,
    id_order: Sequence[Column | str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Insert batch rows whose ``key`` is not in ``target``; the first row per key wins.

    Returns ``(updated_target, inserted)``.  With ``id_col`` the inserted rows
    get fresh dense ids above every existing one, numbered in batch order
    (``id_buckets`` then ``id_order``, see ``dense_ids``); otherwise the batch
    carries its own ids in ``columns``.  Null keys are never inserted.
    """
    keyed = batch.where(F.col(key).isNotNull())
    firsts = first_per_key(keyed.withColumn("_order", order), [key], F.col("_order"), [*[c for c in columns if c != key], "_order"])
    fresh = firsts.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    if id_col is not None:
        fresh = dense_ids(fresh, id_col, max_id(target, id_col), id_buckets, id_order)
    inserted = fresh.select(*target.columns)
    return target.unionByName(inserted), inserted


def classify_changes(
    current: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: str,
    position: str,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Label each batch row ``new``, ``changed`` or ``unchanged`` against ``current``.

    Per key, the sequence is the stored current row (if any) followed by the
    batch rows in ``position`` order.  ``previous_<tracked>`` is the value of
    the preceding element; a row is new when there is none, changed when its
    value differs (as exact text), else unchanged.  Only the tracked column
    counts.  Returns the batch rows with ``previous_<tracked>`` and ``change``.

    ``key_rows`` (rows with a ``key`` column, such as the raw input with its
    copies) is where hot keys are looked for; by default the batch itself.
    """
    seq = _labelled_sequence(current, batch, key, tracked, position, key_rows)
    return seq.where(F.col("_src") == 1).drop("_src", "_hot", "_run")


def _labelled_sequence(
    current: DataFrame, batch: DataFrame, key: str, tracked: str, position: str, key_rows: DataFrame | None
) -> DataFrame:
    """Stored current rows (``_src`` 0) then batch rows (``_src`` 1) per key, labelled.

    When some keys are hot the rows carry ``_hot`` and ``_run`` (see
    ``shift_within_key``): those keys are cut into runs of positions.
    """
    prev_col = f"previous_{tracked}"
    stored = current.where(F.col(key).isNotNull()).withColumn("_src", F.lit(0))
    incoming = batch.where(F.col(key).isNotNull()).withColumn("_src", F.lit(1))
    seq = stored.unionByName(incoming, allowMissingColumns=True)
    hot = hot_keys(incoming if key_rows is None else key_rows, key)
    if hot is not None:
        seq = key_runs(seq, key, hot, F.col(position), first=F.col("_src") == 0)
    seq = shift_within_key(seq, key, ["_src", position], [tracked], "_prev", step=1)
    seq = seq.withColumn(prev_col, F.col(f"_prev.{tracked}")).drop("_prev")
    return seq.withColumn(
        "change",
        F.when(F.col(prev_col).isNull(), F.lit(NEW))
        .when(F.col(tracked) != F.col(prev_col), F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED)),
    )


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: str,
    position: str,
    id_col: str,
    id_buckets: Sequence[Column],
    id_order: Sequence[Column | str],
    as_of_col: str = "_as_of",
    key_rows: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Type-2 merge of ``batch`` into ``history`` tracking one column.

    ``history`` has ``is_current``, ``valid_from`` and ``valid_to``; ``batch``
    holds the value columns, ``key``, a non-negative integer ``position`` and the load
    date of each row in ``as_of_col`` (constant for one load; per file when
    several loads are replayed in one pass).  Each new or changed row opens a
    version valid from its load date; the version it follows, stored or
    added, closes on that date; the last version per key stays current.
    Unchanged rows add nothing, history without a key passes through, and a
    key absent from the batch keeps its open version.  Versions with equal
    start and end dates are kept: two changes in one load.

    Labelling and versioning share one shuffle on ``key`` and run; a key
    holding a large share of the rows is split into runs of positions.  Returns
    ``(merged_history, added_versions)``; added versions get fresh dense ids
    above every stored id, numbered in batch order.  ``key_rows`` is as for
    ``classify_changes``.
    """
    is_live_keyed = F.col("is_current") & F.col(key).isNotNull()
    untouched = history.where(~is_live_keyed)
    current = history.where(is_live_keyed)

    seq = _labelled_sequence(current, batch, key, tracked, position, key_rows)
    seq = seq.where((F.col("_src") == 0) | (F.col("change") != UNCHANGED))
    seq = shift_within_key(seq, key, ["_src", position], [as_of_col], "_next", step=-1)
    seq = seq.withColumns({"_next_from": F.col(f"_next.{as_of_col}"), "_has_next": F.col("_next").isNotNull()})
    if "_run" in seq.columns:
        # Split keys add branches (run edges) under three readers (closed
        # stored rows, new rows, their numbering); a checkpoint in the shared
        # folder runs the windows once.
        seq = seq.drop("_hot", "_run").checkpoint()
    ends = {
        "valid_to": F.when(F.col("_has_next"), F.col("_next_from")),
        "is_current": ~F.col("_has_next"),
    }
    stored_after = (
        seq.where(F.col("_src") == 0)
        .withColumns({"valid_to": F.coalesce(ends["valid_to"], F.col("valid_to")), "is_current": ends["is_current"]})
        .select(*history.columns)
    )
    # Numbering reads the added versions twice, and they are few beside the stored rows that their windows sort.
    added = seq.where(F.col("_src") == 1).withColumns({"valid_from": F.col(as_of_col), **ends}).checkpoint()
    added = dense_ids(added.drop(id_col), id_col, max_id(history, id_col), id_buckets, id_order)
    added_rows = added.select(*history.columns)
    merged = untouched.unionByName(stored_after).unionByName(added_rows)
    return merged, added_rows


def undo_merges(history: DataFrame, day: dt.date) -> DataFrame:
    """The history before all type-2 merges dated ``day`` or later.

    Versions that these merges opened are removed, and a version they closed is
    open and current again.  All other rows stay as they are, so undoing twice
    changes nothing.  One narrow pass: no shuffle, and the date filter reaches
    the scan.
    """
    closed = F.coalesce(F.col("valid_to") >= F.lit(day), F.lit(False))
    kept = history.where(F.col("valid_from").isNull() | (F.col("valid_from") < F.lit(day)))
    return kept.withColumns(
        {"valid_to": F.when(~closed, F.col("valid_to")), "is_current": closed | F.col("is_current")}
    ).select(*history.columns)


def upsert_last_wins(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    order: Column,
    value_columns: Sequence[str],
    id_col: str,
    id_buckets: Sequence[Column],
    id_order: Sequence[Column | str],
    first_order_col: str = "_first",
) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert on ``key``: the last batch row per key wins.

    A stored row holding the key keeps its id and takes the winning row's
    ``value_columns``, nulls included.  Keys not stored add one row each.
    Batch rows with a null key never match: each adds its own row.  New rows
    get fresh dense ids above every stored id, numbered by the first position
    of their key in the batch (``first_order_col``, then ``id_buckets`` and
    ``id_order`` over it).  Returns ``(updated_target, added_rows)``.
    """
    ordered = batch.withColumn("_order", order)
    keyed = ordered.where(F.col(key).isNotNull())
    winning = F.struct(*[F.col(c) for c in value_columns])
    winners = keyed.groupBy(key).agg(F.max_by(winning, "_order").alias("_win"), F.min("_order").alias(first_order_col))
    unkeyed = ordered.where(F.col(key).isNull()).select(key, winning.alias("_win"), F.col("_order").alias(first_order_col))
    stored_keyed = target.where(F.col(key).isNotNull()).withColumn("_stored", F.lit(True))
    stored_unkeyed = target.where(F.col(key).isNull())
    merged_values = {
        c: F.when(F.col("_win").isNotNull(), F.col(f"_win.{c}")).otherwise(F.col(c)) for c in value_columns
    }
    # One join finds both the stored rows to overwrite and the keys to add.
    merged = stored_keyed.join(winners, key, "full_outer").withColumns(merged_values).drop("_win")
    added = unkeyed.select(key, *[F.col(f"_win.{c}").alias(c) for c in value_columns], first_order_col)
    # Stored rows, new rows and their numbering each read the merged rows: the join is done once.
    merged = merged.unionByName(added, allowMissingColumns=True).checkpoint()

    kept = merged.where("_stored").select(*target.columns)
    fresh = merged.where(F.col("_stored").isNull()).select(key, *value_columns, first_order_col)
    fresh = dense_ids(fresh, id_col, max_id(target, id_col), id_buckets, id_order).select(*target.columns)
    updated = stored_unkeyed.unionByName(kept).unionByName(fresh)
    return updated, fresh

"""Incremental loading: which rows, reports and dates are not held yet.

The core operator is :func:`new_rows`, the whole-row difference between a batch and
a store. Rows are compared on every shared column with null matching null, copies
inside the batch survive, and a revised value is simply a new row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def align_types(stored: DataFrame, batch: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Cast the stored columns to the batch's types so that both compare alike.

    A compared column the store has but the batch lacks is an error, named in the message.
    """
    cols = list(cols) if cols is not None else list(stored.columns)
    types = {f.name: f.dataType for f in batch.schema.fields}
    missing = [c for c in cols if c not in types]
    if missing:
        raise ValueError(f"stored columns missing from the batch: {', '.join(missing)}")
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    return stored.select(
        *[F.col(c) if stored_types.get(c) == types[c] else F.col(c).cast(types[c]).alias(c) for c in cols]
    )


def mark_new(
    batch: DataFrame, stored: DataFrame | None, cols: Sequence[str], together: Sequence[int | str], order: Sequence[str] = (), name: str = "_new"
) -> DataFrame:
    """All batch rows, with whether :func:`new_rows` would give them as column ``name``.

    Batch and store move once, dealt by the columns ``together``. These should keep their values over many rows in a row, like a
    report's url and region: such rows then travel side by side and compress to a small part of their size. A number before
    them sets how many tasks share the rows, which keeps each of them in memory.
    """
    marked = batch.withColumn("_held", F.lit(False))
    if stored is not None:
        held = align_types(stored, batch, cols).withColumn("_held", F.lit(True))
        marked = marked.unionByName(held, allowMissingColumns=True)
    line = Window.partitionBy(*cols).orderBy(F.col("_held").desc(), *order)
    ranked = marked.repartition(*together).withColumn(name, F.rank().over(line) == 1)
    return ranked.where(~F.col("_held")).drop("_held")


def new_rows(
    batch: DataFrame,
    stored: DataFrame | None,
    cols: Sequence[str] | None = None,
    order: Sequence[str] | None = None,
    prune_on: Sequence[str] = (),
    together: Sequence[int | str] = (),
) -> DataFrame:
    """Batch rows with no equal row in the store, compared on ``cols`` (default: all shared columns).

    Null matches null and text compares exactly. Columns only the batch has pass
    through; a column that only the store has is an error. Every copy of a new row is kept.

    With ``order`` (for example ``["fetched_at", "page_id"]``) the batch is a sequence
    of loads: a row also counts as held when an earlier load (by ``order``) already
    brought it, so only the earliest load holding a new value adds it, with all of
    its copies. Running the loads one by one gives the same rows.

    Plan: batch and store are marked and grouped once on the compared columns; the
    map-side partial aggregation collapses repeated rows before the shuffle, so a
    value held millions of times moves as a handful of rows. The decisions are joined
    back to the batch with a null-safe equi-join (AQE splits a skewed batch side).

    ``prune_on`` names compared columns (a report's url, its year) whose distinct batch
    values are few: stored rows with other values can never match, so the store is
    first semi-joined to those values. Only the store's matching slice is then shuffled,
    and a store partitioned on such a column is pruned to the batch's partitions.

    ``together`` names compared columns by which all rows are dealt and then compared in place, without a join
    (see :func:`mark_new`). No few of their values may hold most of the rows.
    """
    if stored is None:
        if not order:
            raise ValueError("new_rows needs a store, a load order, or both")
        cols = list(cols) if cols is not None else list(batch.columns)
    else:
        cols = list(cols) if cols is not None else [c for c in batch.columns if c in stored.columns]
        stored = align_types(stored, batch).select(*cols)
        if prune_on:
            keys = batch.select(*prune_on).distinct()
            stored = stored.join(keys, _null_safe_keys(stored, keys, prune_on), "left_semi")
    if together:
        return mark_new(batch, stored, cols, together, order or ()).where("_new").drop("_new")
    if stored is not None:
        if not order:
            return batch.join(stored, _null_safe_keys(batch, stored, cols), "left_anti")

    load = F.struct(*[F.col(c) for c in order])
    marked = batch.select(*cols, load.alias("_load"), F.lit(False).alias("_held"))
    if stored is not None:
        load_type = batch.select(load.alias("l")).schema["l"].dataType
        marked = marked.unionByName(
            stored.select(*cols, F.lit(None).cast(load_type).alias("_load"), F.lit(True).alias("_held"))
        )
    first = (
        marked.groupBy(*cols)
        .agg(F.max("_held").alias("_held"), F.min("_load").alias("_first"))
        .where(~F.col("_held"))
        .drop("_held")
    )
    keyed = batch.withColumn("_load", load)
    cond = _null_safe_keys(keyed, first, cols) & (keyed["_load"] == first["_first"])
    return keyed.join(first, cond, "left_semi").drop("_load")


def skip_fetched(manifest: DataFrame, held: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Manifest entries whose key is not held yet."""
    keys = [key] if isinstance(key, str) else list(key)
    return manifest.join(held.select(*keys).distinct(), keys, "left_anti")


def high_watermark(df: DataFrame, column: str, default: str = "1990-01-01") -> DataFrame:
    """One row ``(mark, mode)``: the largest non-null value with mode ``append``, else
    ``default`` with mode ``replace`` (empty store, or only null values)."""
    top = df.agg(F.max(column).alias("_top"))
    return top.select(
        F.coalesce(F.col("_top"), F.lit(default).cast(df.schema[column].dataType)).alias("mark"),
        F.when(F.col("_top").isNull(), F.lit("replace")).otherwise(F.lit("append")).alias("mode"),
    )


def after_watermark(periods: DataFrame, marks: DataFrame, period: str, keys: Sequence[str] = ()) -> DataFrame:
    """Periods strictly after the mark of their keys; every period when there is no mark.

    ``marks`` holds column ``mark`` and one row per key. Without keys its single value
    is used as a scalar subquery, so no join is planned at all.
    """
    keys = list(keys)
    if not keys:
        mark = marks.select(F.max("mark")).scalar()
        return periods.where(mark.isNull() | (F.col(period) > mark))
    joined = periods.join(marks.select(*keys, "mark"), keys, "left")
    return joined.where(F.col("mark").isNull() | (F.col(period) > F.col("mark"))).drop("mark")


def missing_dates(expected: DataFrame, held: Sequence[DataFrame], date_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Expected (key, date) rows minus every held table; nulls in held tables are ignored.

    A held table without the key columns removes the date for every key (holidays).
    """
    out = expected
    for h in held:
        on = [k for k in keys if k in h.columns] + [date_col]
        out = out.join(h.select(*on).where(F.col(date_col).isNotNull()).distinct(), on, "left_anti")
    return out

"""Cleaning and reshaping: junk-row filters, unpivot, typing with rejected values, unions, look-ups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.operators.arrays import explode_array


def drop_junk_rows(df: DataFrame, column: str, labels: Sequence[str] = (), prefixes: Sequence[str] = ()) -> DataFrame:
    """Remove rows whose label is exactly one of ``labels`` or starts with a prefix; null labels stay."""
    c = F.col(column)
    junk = F.lit(False)
    if labels:
        junk = junk | c.isin(list(labels))
    for p in prefixes:
        junk = junk | c.startswith(p)
    return df.where(c.isNull() | ~junk)


def filter_links(df: DataFrame, column: str, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Case-sensitive substring filter: all of ``include`` present, none of ``exclude``."""
    c = F.col(column)
    cond = c.isNotNull()
    for s in include:
        cond = cond & c.contains(s)
    for s in exclude:
        cond = cond & ~c.contains(s)
    return df.where(cond)


def route_rows(df: DataFrame, column: str, codes: Sequence[str], inside: str, outside: str, name: str = "route") -> DataFrame:
    """Label each row by membership of ``column`` in a code list (exact case)."""
    return df.withColumn(name, F.when(F.col(column).isin(list(codes)), F.lit(inside)).otherwise(F.lit(outside)))


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None, variable: str, value: str) -> DataFrame:
    """Wide to long with nulls kept; ``values=None`` melts every column not in ``ids``.

    Headings are quoted, so a heading holding a ``.`` stays one column.
    """
    values = list(values) if values is not None else [c for c in df.columns if c not in ids]

    def quoted(name: str) -> Column:
        return F.col("`" + name.replace("`", "``") + "`")

    return df.unpivot([quoted(c) for c in ids], [quoted(c) for c in values], variable, value)


def apply_types(rows: DataFrame, parsers: Mapping[str, Callable[[Column], Column]], rejected: str | None = None) -> DataFrame:
    """Text columns replaced by what their parsers make of them; a text that doesn't parse becomes null.

    With ``rejected`` that column lists the texts lost this way, as ``array<struct<column_name, value>>``, so that
    they can be kept for review (see :func:`rejected_values`). No row is dropped.
    """
    typed = {name: parse(F.col(name)) for name, parse in parsers.items()}
    if rejected:
        lost = [
            F.when(F.col(name).isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
            for name, value in typed.items()
        ]
        typed[rejected] = F.array_compact(F.array(*lost))
    return rows.withColumns(typed)


def rejected_values(rows: DataFrame, keys: Sequence[str], rejected: str = "rejected") -> DataFrame:
    """``keys, column_name, value, cells``: how often each rejected text occurs per key."""
    cells = explode_array(rows.select(*keys, rejected), rejected, "_cell", *keys).select(*keys, "_cell.*")
    return cells.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("cells"))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all by column name; a column a frame lacks is null there.

    Columns whose types differ between frames become strings first, so a double
    column in one file and ``ND`` text in another coexist.
    """
    types: dict[str, set] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType)
    conflicted = {n for n, ts in types.items() if len(ts) > 1}
    cast = [f.select(*[F.col(c).cast("string").alias(c) if c in conflicted else F.col(c) for c in f.columns]) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cast)


def lookup_join(df: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left equi-join to a dimension, keeping both key columns; unmatched rows get nulls.

    The join strategy is left to Spark: a small dimension is broadcast from its
    measured size, a large one is shuffled."""
    return df.join(dim, df[left_key] == dim[right_key], "left")


def success_rate(status: DataFrame, group: Sequence[str], ok: str = "ok") -> DataFrame:
    """Per group: attempts, successes and successes / attempts (null for no attempts)."""
    g = status.groupBy(*group).agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col(ok)).alias("successes"))
    return g.select(
        *group,
        F.col("attempts").cast("long"),
        F.col("successes").cast("long"),
        F.try_divide(F.col("successes").cast("double"), F.col("attempts")).alias("success_rate"),
    )


def flag_truncated(df: DataFrame, count: Column, cap: int, name: str = "truncated") -> DataFrame:
    """Mark rows whose item count reaches a service cap (the result may have been cut)."""
    return df.withColumn(name, count >= F.lit(cap))

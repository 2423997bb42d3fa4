"""Calendars: year, business-day and quarter ranges, and per-key calendar densification.

Anything that would read the clock takes an explicit ``as_of`` date instead, so a
run can be repeated exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _date(d: str | Column) -> Column:
    return F.lit(d).cast("date") if isinstance(d, str) else d


def date_sequence(start: str | Column, end: str | Column) -> Column:
    """Every day from ``start`` to ``end`` inclusive; empty (never backwards) when start > end."""
    s, e = _date(start), _date(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))


def year_range(spark: SparkSession, start: int, as_of: str) -> DataFrame:
    """``year`` from ``start`` to the year of ``as_of``, inclusive."""
    years = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.year(_date(as_of)))).alias("year"))
    return years.select(F.col("year").cast("int"))


def business_days(spark: SparkSession, start: str, as_of: str, name: str = "date") -> DataFrame:
    """Monday to Friday from ``start`` to the day before ``as_of``, inclusive; no rows when empty."""
    days = spark.range(1).select(F.explode(date_sequence(start, F.date_sub(_date(as_of), 1))).alias(name))
    return days.where(F.weekday(name) < 5)


def quarter_range(spark: SparkSession, start: str, as_of: str) -> DataFrame:
    """``(year, quarter)`` from the quarter of ``start`` to the quarter holding ``as_of``, the unfinished one included."""
    first = F.trunc(_date(start), "quarter")
    last = F.trunc(_date(as_of), "quarter")
    q = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 3 MONTH"))).alias("q"))
    return q.select(F.year("q").cast("int").alias("year"), F.quarter("q").cast("int").alias("quarter"))


def densify_calendar(
    keys: DataFrame,
    facts: DataFrame,
    key: Sequence[str],
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """One row per key row and calendar day from ``start`` to ``end``, facts left-joined.

    Every column of ``keys`` is carried onto its rows (a name beside the ticker, say).

    Measures are null on gaps (no filling). The calendar is generated per key row by
    ``explode(sequence(...))`` rather than by a join, so each key expands inside its
    own task, and the join with the facts is an ordinary equi-join on (key, date).
    """
    key = list(key)
    grid = keys.select("*", F.explode(date_sequence(start, end)).alias(date_col))
    return grid.join(facts, key + [date_col], "left")

"""Term statistics over a text column: tokenising, stop words, counts and the top terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A term is a maximal run of two or more Unicode letters.
TERM_PATTERN = r"\p{L}{2,}"


def terms(text: Column) -> Column:
    """The terms of a text, in order."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), F.lit(0))


def term_counts(docs: DataFrame, text: str, stop_words: Sequence[str]) -> DataFrame:
    """``(term, n)``: occurrences of every term over all rows, stop words removed.

    The count is one aggregation with map-side partial counts, so a very frequent
    term is counted inside each task before anything is shuffled.
    """
    words = docs.select(F.explode(terms(F.col(text))).alias("term"))
    words = words.where(~F.col("term").isin(list(stop_words)))
    return words.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms with the largest ``n``, ties by term in code-point order, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged at the end, so
    only ``k`` rows per partition travel.
    """
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.select("term", F.col("n").cast("long").alias("n"), F.row_number().over(w).cast("int").alias("rank"))

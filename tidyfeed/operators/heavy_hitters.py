"""The most frequent terms of a corpus without counting every term.

Terms are first counted by hash bucket. The number of buckets is fixed, so these counts stay small however
large the vocabulary is. A bucket's total is never below the count of a term in it. The k-th largest exact count
among the terms of the k largest buckets is therefore a floor: a term of the top k must lie in a bucket
that reaches it, and only the terms of those buckets are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16


def frequent_terms(words: DataFrame, k: int = 100, buckets: int = BUCKETS) -> DataFrame:
    """``(term, n)`` for the ``k`` most frequent terms of a one-column ``term`` table.

    All counts are exact; ties are broken by term.
    """
    placed = words.select("term", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))

    def top(chosen: DataFrame) -> DataFrame:
        # At most one row per bucket is broadcast.
        kept = placed.join(F.broadcast(chosen.select("bucket")), "bucket", "left_semi")
        return kept.groupBy("term").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("term")).limit(k)

    floor = top(sizes.orderBy(F.desc("size"), F.asc("bucket")).limit(k)).select(F.min("n")).scalar()
    return top(sizes.where(F.col("size") >= floor))

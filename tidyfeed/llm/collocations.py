"""Mines the phrases of two to four words that are more than the sum of their words, per language.

Every task counts its texts' word windows in a trie that it writes out as sorted runs; the runs meet by their first two
words, where they are merged while they stream past, so no task holds all phrases of a language or of a word. Pairs are
counted first; longer windows only count where all their pairs are frequent. From then on only phrases found ``least``
times or more travel.

A phrase's score is floor(2,000,000 a / (l + r)) for the cut where that is lowest: a is how often the phrase occurs, l and r how
often its two parts do. It reaches a million where the parts never occur apart. A phrase that mostly occurs within a
longer one is left out. Equal scores are ordered by a, then by phrase.

A-Z count as a-z. ``. , ; : ! ?`` and line ends part a text into pieces that no phrase crosses. Null texts are empty, and null
languages count as ``und``. Empty tables give no phrases. Other columns aren't read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.llm.phrase_trie import FILTER_BITS, count_windows, filter_words, merge_runs
from tidyfeed.session import stage
from tidyfeed.tables import read_table

LEAST = 30
TOP = 2000
# A phrase goes if a longer one holds this share of its occurrences, in hundredths.
WITHIN = 80
SALTS = 64


def frequent_phrases(df: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> DataFrame:
    """``lang, words, phrase, n`` of all phrases of one to four words found ``least`` times; ``words`` 0 counts all words."""
    spark = df.sparkSession
    texts = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))

    def merged(count, key: list[str], longer: bool) -> DataFrame:
        runs = texts.mapInArrow(count, "lang string, head binary, third binary, fourth binary, n long").select("lang", *key, "n")
        dealt = runs.repartition("lang", "head").sortWithinPartitions("head", "lang", *key[1:])
        return dealt.mapInArrow(merge_runs(least, longer), "lang string, words int, phrase binary, n long")

    short = stage(merged(count_windows, ["head"], False), "short-phrases")
    words = short.filter("words = 2").select("phrase").mapInArrow(filter_words, "word long, bits long")
    # The filter's size is fixed, so this stays small however many pairs are frequent.
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    frequent = spark.sparkContext.broadcast(bits)
    longer = merged(lambda batches: count_windows(batches, frequent.value), ["head", "third", "fourth"], True)
    return short.unionByName(longer).withColumn("phrase", F.col("phrase").cast("string"))


def _exact(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")


def _weakest_cuts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` for the cut of each candidate that gives the lowest score."""
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left = F.expr("substring_index(phrase, ' ', k)")
    cuts = cuts.withColumn("left", left).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cuts.withColumn("exact_a", _exact("a")).withColumn("apart", _exact("l") + _exact("r"))
    scored = scored.withColumn("score", F.expr("(2000000BD * exact_a) div apart"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _held_by_longer(candidates: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: phrases inside longer candidates, with the most occurrences of such a one."""
    words = F.split("phrase", " ")
    spans = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), i -> array_join(slice(_w, i, size), ' '))))"
    )
    inner = candidates.filter("words > 2").withColumn("_w", words).select("lang", F.explode(spans).alias("phrase"), "n")
    return inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language; ``n`` counts all its words."""
    phrases = stage(frequent_phrases(df, text, lang, least), "phrases")
    candidates = phrases.filter("words > 1")
    sizes = phrases.filter("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    scored = _weakest_cuts(candidates, phrases.filter("words > 0")).join(_held_by_longer(candidates), ["lang", "phrase"], "left")
    within = F.coalesce(_exact("longer") * 100 >= _exact("a") * WITHIN, F.lit(False))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = scored.filter(~within).drop("longer").withColumn("_salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    # The best of each share of a language first, so that a large language isn't sorted in one task.
    for group in (["lang", "_salt"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first phrases of each language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))

"""Language of web pages by Bayesian fusion of evidence.

Four sources speak for a page's language: its visible text, the language its markup declares, the
suffix of its address, and its host. The text gives likelihoods under byte-trigram models of each
language. How far a declaration or a suffix can be trusted is counted over all pages, against what
their texts say. A host's prior is smoothed towards that of its suffix, which is smoothed towards that of
all pages; a page's own vote is left out of its host's prior.

Null or empty pages and addresses give no evidence and leave the other sources to decide. Of equally likely
languages the first in alphabetical order counts. Without labelled texts every language is null. Repeated rows count
as often as they occur, and empty tables give no rows. Columns named like an output column are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.session import stage
from tidyfeed.tables import read_table

# Different labelled texts learned from, per language, and the characters read of each.
TEXTS_PER_LANGUAGE = 1_000
LONGEST_LEARNED = 20_000
BUCKETS = 1 << 16
# Trigrams overlap, so each counts for a third; a page counts as this many trigrams at most, since its words repeat.
TRIGRAM_WEIGHT = 1 / 3
MOST_TRIGRAMS = 300
# Pages that the broader group's prior counts for in the narrower one's.
PRIOR_PAGES = 5.0

HIDDEN = r"(?is)<(script|style|nav|title)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def trigram_buckets(text: str) -> np.ndarray:
    """A bucket for every three bytes of the lower-case letters of a text."""
    letters = " ".join(text.lower().split()).encode("utf-8", "replace")
    codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    joined = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return joined * np.uint32(2654435761) >> np.uint32(16)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood of every trigram bucket in each language."""

    languages: tuple[str, ...]
    table: np.ndarray

    def likelihoods(self, text: str) -> list[float]:
        found = trigram_buckets(text)
        if not len(found):
            return [0.0] * len(self.languages)
        mean = self.table[found].mean(axis=0)
        return (mean * min(len(found), MOST_TRIGRAMS) * TRIGRAM_WEIGHT).tolist()


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> TextModel:
    """Trigram models from a bounded sample of texts with known language; without any, a model of no languages."""
    usable = labelled.filter(F.col(lang).isNotNull() & (F.length(text) > 0)).select(lang, text, F.xxhash64(text).alias("_hash"))
    languages = sorted(row[0] for row in usable.select(lang).distinct().collect())
    counts = np.zeros((BUCKETS, len(languages)))
    for i, language in enumerate(languages):
        # The texts are chosen by their hashes alone; only chosen ones move, and equal ones once.
        own = usable.filter(F.col(lang) == language)
        last = own.select("_hash").distinct().orderBy("_hash").limit(TEXTS_PER_LANGUAGE).agg(F.max("_hash")).first()[0]
        part = F.substring(text, 1, LONGEST_LEARNED)
        sample = own.filter(F.col("_hash") <= last).groupBy("_hash").agg(F.min(part).alias("part"))
        for row in sample.select("part").toLocalIterator():
            counts[:, i] += np.bincount(trigram_buckets(row[0]), minlength=BUCKETS)
    smoothed = counts + 0.1
    return TextModel(tuple(languages), np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def _address(url: Column) -> dict[str, Column]:
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return {"host": host, "suffix": F.regexp_extract(host, r"([^.]+)$", 1)}


def identify(pages: DataFrame, model: TextModel, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``language``, ``probability`` and ``text_language``; the page itself is dropped.

    ``text_language`` is what the text alone says, null without text.
    """
    languages = list(model.languages)
    own_columns = [c for c in pages.columns if c not in (html, "language", "probability", "text_language")]
    if not languages:
        unknown = F.lit(None).cast("string")
        return pages.select(*own_columns, unknown.alias("language"), F.lit(None).cast("double").alias("probability"), unknown.alias("text_language"))
    names = F.array(*map(F.lit, languages))

    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        return pa.array([model.likelihoods(value.as_py() or "") for value in texts], pa.list_(pa.float64()))

    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    read = pages.select(*own_columns, html).withColumns(
        {"_text": likelihoods(F.regexp_replace(F.col(html), HIDDEN, " ")), "_declared": declared}
        | {f"_{name}": value for name, value in _address(F.col(url)).items()}
    ).drop(html)
    best = lambda values: F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    spoken = F.array_max("_text") != F.array_min("_text")
    read = stage(read.withColumn("text_language", F.when(spoken, best(F.col("_text")))), "page-evidence")

    votes = [F.count_if(F.col("text_language") == name).cast("double") for name in languages]
    counted = lambda *by: read.groupBy(*by).agg(F.array(*votes).alias("n"))
    zip_sum = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    share = lambda values, broader: F.transform(
        zip_sum(values, F.transform(broader, lambda p: p * PRIOR_PAGES)),
        lambda n: n / (F.aggregate(values, F.lit(0.0), lambda s, v: s + v) + PRIOR_PAGES),
    )
    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    overall = counted().select(share(F.col("n"), even).alias("_all"), F.col("n").alias("_votes"))
    suffixes = counted("_suffix").withColumnRenamed("n", "_suffix_n")
    hosts = counted("_host").withColumnRenamed("n", "_host_n")
    declarations = counted("_declared").withColumnRenamed("n", "_declared_n")

    joined = read.join(hosts, "_host").join(suffixes, "_suffix").join(declarations, "_declared").crossJoin(F.broadcast(overall))
    own = F.transform(names, lambda name: F.when(name == F.col("text_language"), -1.0).otherwise(0.0))
    joined = joined.withColumn("_prior", share(zip_sum(F.col("_suffix_n"), own), F.col("_all")))
    joined = joined.withColumn("_prior", share(zip_sum(F.col("_host_n"), own), F.col("_prior")))
    # How often pages of each language declare this one; an absent declaration says nothing. The suffix speaks through the prior.
    said = lambda key, counts: F.when(
        F.col(key) != "", F.zip_with(counts, F.col("_votes"), lambda n, all_: F.log((n + 0.5) / (all_ + 1)))
    ).otherwise(F.transform(names, lambda _: F.lit(0.0)))
    total = zip_sum(F.col("_text"), F.transform("_prior", lambda p: F.log(p)))
    total = zip_sum(total, said("_declared", F.col("_declared_n")))
    out = joined.withColumn("_total", total).withColumn("language", best(F.col("_total")))
    weight = F.aggregate("_total", F.lit(0.0), lambda s, v: s + F.exp(v - F.array_max("_total")))
    return out.withColumn("probability", 1 / weight).select(*own_columns, "language", "probability", "text_language")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page, with text models learned from the labelled documents."""
    model = learn_languages(read_table(spark, sf_dir, "documents").select("text", "lang"))
    return identify(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"), model)

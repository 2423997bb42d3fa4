"""Text quality rules whose thresholds adapt to each language and source.

Each text gets a few counts. Their ratios feed mergeable quantile sketches, one per language and
source; a text is dropped when a ratio lies far outside the middle half of its own group. Groups
too small to describe themselves use their language's merged sketch, and small languages the
merged sketch of all texts. Everything is built from native column functions.

Null and empty texts have no words and fail the base rule. A null language or source is a group
of its own. Repeated rows count as often as they occur. Columns named like an output column are
replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.session import stage
from tidyfeed.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Ratio -> the least distance from the middle half that counts as far, for groups without spread.
RATIOS = {"word_length": 0.5, "symbol_rate": 0.05, "dup_line_rate": 0.05, "repeat_rate": 0.05}
# A ratio is far outside beyond this many times the height of the group's middle half.
REACH = 6.0
# Texts a group needs to be judged by its own sketch, and items a sketch keeps per level.
LEAST_TEXTS = 200
SKETCH_SIZE = 800


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice among ``words``."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def places(ordered: Column) -> Column:
        same = lambda window, k: F.coalesce(F.get(ordered, k)["h"] == window["h"], F.lit(False))
        marked = F.transform(ordered, lambda window, k: F.when(same(window, k - 1) | same(window, k + 1), window["i"]))
        return F.sort_array(F.filter(marked, lambda place: place.isNotNull()))

    def covered(found: Column) -> Column:
        gaps = F.transform(found, lambda place, k: F.least(F.lit(3), place - F.coalesce(F.get(found, k - 1), F.lit(-3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    return _let(F.sort_array(windows), lambda ordered: _let(places(ordered), covered))


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (long)."""
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(content, WHITE_SPACE), "")
    lines = F.filter(F.split(content, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    repeated_lines = _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    return (
        df.withColumn("_counts", counts)
        .withColumn("n_symbols", F.regexp_count(content, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", repeated_lines.cast("long"))
        .withColumns({name: F.col("_counts")[name] for name in ("n_words", "word_chars", "n_repeat_words")})
        .drop("_counts")
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add the ratios that the adaptive rules judge; null for texts without words."""
    per_word = lambda name: F.col(name) / F.when(F.col("n_words") > 0, F.col("n_words"))
    return counts.withColumns(
        {
            "word_length": per_word("word_chars"),
            "symbol_rate": per_word("n_symbols"),
            "dup_line_rate": per_word("n_dup_lines"),
            "repeat_rate": per_word("n_repeat_words"),
        }
    )


def group_limits(ratios: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Lowest and highest accepted ratio per language and source, from mergeable sketches."""
    own = ratios.groupBy(lang, source).agg(
        F.count("word_length").alias("texts"),
        *(F.kll_sketch_agg_double(F.col(name), F.lit(SKETCH_SIZE)).alias(name) for name in RATIOS),
    )
    own = stage(own, "quality-sketches")
    merged = [F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(F.col(name)).alias(name) for name in RATIOS)]
    tagged = lambda df, level: df.select(
        *(c for c in (lang, source) if c in df.columns), F.struct("texts", *RATIOS).alias(level)
    )
    by_lang, overall = tagged(own.groupBy(lang).agg(*merged), "by_lang"), tagged(own.agg(*merged), "overall")
    own = tagged(own, "own").alias("o")
    joined = own.join(by_lang.alias("l"), F.col(f"o.{lang}").eqNullSafe(F.col(f"l.{lang}"))).join(overall)
    chosen = (
        F.when(F.col("own.texts") >= LEAST_TEXTS, F.col("own"))
        .when(F.col("by_lang.texts") >= LEAST_TEXTS, F.col("by_lang"))
        .otherwise(F.col("overall"))
    )
    out = joined.select(F.col(f"o.{lang}").alias(lang), F.col(f"o.{source}").alias(source), chosen.alias("chosen"))
    limits = {}
    for name, least in RATIOS.items():
        at = lambda q: F.when(F.col("chosen.texts") > 0, F.kll_sketch_get_quantile_double(F.col(f"chosen.{name}"), F.lit(q)))
        far = F.lit(REACH) * F.greatest(at(0.75) - at(0.25), F.lit(least))
        limits |= {f"{name}_low": at(0.25) - far, f"{name}_high": at(0.75) + far}
    return out.select(lang, source, *(value.alias(name) for name, value in limits.items()))


def judge(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Add the counts of :func:`text_counts`, ``base_failed`` and ``kept``; the text itself is dropped.

    ``base_failed``: under 50 words, or more than half of the words in repeated windows. ``kept`` is
    false for those, and for texts with a ratio outside the limits of their language and source.
    """
    ratios = stage(with_ratios(text_counts(df, text)).drop(text), "quality-counts")
    # Once written, the limits have a known size, so that Spark broadcasts them unless there are very many groups.
    limits = stage(group_limits(ratios, lang, source).withColumnsRenamed({lang: "_lang", source: "_source"}), "quality-limits")
    inside = F.lit(True)
    for name in RATIOS:
        inside &= F.coalesce(F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    match = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    judged = ratios.join(limits, match, "left").withColumn("base_failed", failed).withColumn("kept", ~failed & inside)
    return judged.select(*(c for c in ratios.columns if c not in RATIOS), "base_failed", "kept")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

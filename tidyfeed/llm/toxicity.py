"""Toxicity scores from compression distance.

Two zstandard dictionaries are built from labelled texts: one from ordinary text, one from the same
text plus the words that toxic texts hold many times more often than ordinary ones. Every word of a text is
a window. It is compressed with both dictionaries, and the two lengths say how much better the toxic
dictionary knows it. Calibration texts, apart from those behind the dictionaries, tell how many windows of each
pair of lengths ordinary texts have for their size, and how many more toxic texts have. Every such window is
evidence, and weighs less the more distinct words a text has.

Null and empty texts hold no window and score as low as a text can. Labels are read only from the rows given
for learning, at most ``MOST_TOXIC`` and ``MOST_ORDINARY`` of them and ``MOST_CHARACTERS`` per label; every text
is scored whole.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.tables import read_table

# Bounds of the labelled sample, which is held in memory. Longer texts aren't learned from, only scored.
MOST_TOXIC = 2_000
MOST_ORDINARY = 12_000
LONGEST_LEARNED = 1_000_000
MOST_CHARACTERS = 150_000_000
# Score from which a text counts as toxic.
TOXIC_FROM = 0.7
# Windows are written with every byte three times, so that short words still save whole bytes.
WIDTH = 3
LEVEL = 12
ORDINARY_BYTES = 24_000
REMEMBERED_WINDOWS = 400_000
# How many times more often toxic texts must hold a word for the toxic dictionary. The value with the fewest errors in calibration counts.
RATE_RATIOS = (160, 40, 10)
# Everything in ASCII but letters separates windows.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def windows(text: str) -> set[bytes]:
    """The distinct lower-case words of a text."""
    return set(text.lower().encode("utf-8", "replace").translate(LETTERS).split())


def widen(window: bytes) -> bytes:
    out = bytearray(WIDTH * len(window))
    for i in range(WIDTH):
        out[i::WIDTH] = window
    return bytes(out)


class Lengths(dict):
    """Per window: its size, and its compressed lengths under the toxic and the ordinary dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        import zstandard

        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_checksum=False, write_content_size=False)

        def compressor(content: bytes):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress

        self.toxic, self.ordinary = compressor(toxic), compressor(ordinary)

    def __missing__(self, window: bytes) -> tuple[int, int, int]:
        if len(self) > REMEMBERED_WINDOWS:
            self.clear()
        wide = widen(b" " + window + b" ")
        found = self[window] = (min(len(window), 20), len(self.toxic(wide)), len(self.ordinary(wide)))
        return found


@functools.lru_cache(maxsize=2)
def _lengths(toxic: bytes, ordinary: bytes) -> Lengths:
    return Lengths(toxic, ordinary)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, excess per pair of lengths, and the evidence from which a text is toxic (infinite: none is).

    ``excess``: windows that a toxic text has beyond an ordinary one, over the share of such windows in ordinary texts.
    """

    toxic: bytes
    ordinary: bytes
    excess: dict[tuple[int, int, int], float]
    threshold: float

    def evidence(self, text: str) -> float:
        """Log-odds of the windows that the toxic dictionary knows better, given the number of distinct words."""
        return self.weigh(windows(text))

    def weigh(self, words: set[bytes]) -> float:
        found = Counter(map(_lengths(self.toxic, self.ordinary).__getitem__, words))
        return math.fsum(found[pair] * math.log1p(self.excess[pair] / len(words)) for pair in found.keys() & self.excess.keys())

    def score(self, text: str) -> float:
        """Between 0 and 1; ``TOXIC_FROM`` or more at the threshold and beyond."""
        return 1 / (1 + math.exp(self.threshold - self.evidence(text) - math.log(TOXIC_FROM / (1 - TOXIC_FROM)) - 1e-9))


def learn(texts: Iterable[tuple[str, bool]]) -> ToxicityModel:
    """Build dictionaries from two thirds of the texts of each label and calibrate on the rest.

    Without a word that tells toxic from ordinary texts, or without calibration texts of both labels, no text is toxic.
    """
    labelled = sorted(texts)
    by_label = [[row for row in labelled if row[1] == toxic] for toxic in (False, True)]
    first = [row for rows in by_label for i, row in enumerate(rows) if i % 3]
    rest = [row for rows in by_label for i, row in enumerate(rows) if i % 3 == 0]
    totals = Counter(toxic for _, toxic in first)
    common = Counter(word for text, toxic in first if toxic for word in windows(text))
    usual = Counter(word for text, toxic in first if not toxic for word in common.keys() & windows(text))
    least = max(3, totals[True] // 110)
    ratio = lambda word: (common[word] + 0.5) / (totals[True] + 1) * (totals[False] + 1) / (usual[word] + 0.5)
    telling = sorted((n, word, ratio(word)) for word, n in common.items() if n >= least)
    plain = b" ".join(b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())[:200] for text, toxic in first if not toxic)
    ordinary = widen(plain[:ORDINARY_BYTES] + b" ")
    seen = [(windows(text), toxic) for text, toxic in rest]
    chosen = [[word for _, word, found in telling if found >= wanted] for wanted in RATE_RATIOS]
    return min((calibrate(words, ordinary, seen) for words in chosen), key=itemgetter(0))[1]


def calibrate(telling: list[bytes], ordinary: bytes, texts: list[tuple[set[bytes], bool]]) -> tuple[int, ToxicityModel]:
    """The model with these telling words, and how many of the calibration texts it gets wrong."""
    known = ordinary + widen(b" ".join([b"", *telling, b""]))
    lengths = _lengths(known, ordinary)
    texts_of, sizes, counts = Counter(), Counter(), {True: Counter(), False: Counter()}
    for words, toxic in texts:
        texts_of[toxic] += 1
        sizes[toxic] += len(words)
        counts[toxic].update(map(lengths.__getitem__, words))
    excess = {}
    for pair, n in counts[True].items():
        usual = (counts[False][pair] + 0.5) / (sizes[False] + 1)
        more = (n - usual * sizes[True]) / texts_of[True]
        if pair[1] < pair[2] and more > 0:
            excess[pair] = more / usual

    model = ToxicityModel(known, ordinary, excess, math.inf)
    strength = sorted(((model.weigh(words), toxic) for words, toxic in texts), reverse=True)
    # The threshold lies in the middle of the gap that leaves the fewest calibration texts on the wrong side.
    wrong = fewest = texts_of[True]
    threshold = math.inf
    if telling and texts_of[True] and texts_of[False]:
        for (value, toxic), (following, _) in zip(strength, strength[1:]):
            wrong += -1 if toxic else 1
            if wrong < fewest and following < value:
                fewest, threshold = wrong, (value + following) / 2
    return fewest, replace(model, threshold=threshold)


def learn_from(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from a bounded sample of labelled texts: those whose keys hash lowest, per label.

    The sample is chosen by keys and lengths, so only its own texts move.
    """
    order = (F.xxhash64("_key"), F.col("_key"))
    so_far = F.sum("_length").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    usable = texts.filter(F.col(text).isNotNull() & (F.length(text) <= LONGEST_LEARNED))
    lengths = usable.select(F.col(key).alias("_key"), F.length(text).cast("long").alias("_length"))
    rows: list[tuple[str, bool]] = []
    for label, most in ((1, MOST_TOXIC), (0, MOST_ORDINARY)):
        keys = lengths.join(labels.filter(F.col(toxic) == label).select(F.col(key).alias("_key")), "_key")
        keys = keys.orderBy(*order).limit(most).withColumn("_so_far", so_far).filter(F.col("_so_far") <= MOST_CHARACTERS).select("_key")
        sample = usable.join(F.broadcast(keys.distinct()), F.col(key) == F.col("_key"), "left_semi")
        rows += [(row[0], bool(label)) for row in sample.select(text).toLocalIterator()]
    return learn(rows)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """The score (0 to 1) of a text column."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(value.as_py() or "") for value in texts], pa.float64())

    return scores(F.col(text))


def held_out(key: str = "doc_id") -> Column:
    """Whether a row's label is kept from learning, for measuring accuracy."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def corpus_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents that aren't held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    usable = labels.select("doc_id", "toxic").filter(~held_out())
    return learn_from(docs.select("doc_id", "text"), usable)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", toxicity(corpus_model(spark, sf_dir)))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )

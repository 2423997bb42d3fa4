"""Benchmark items leaked into a corpus, found by BM25 retrieval and verified by shingle overlap.

The test items form an inverted index with BM25 impacts, scaled so that an item scores 1 against
itself. Every passage of every text is a query; block-max WAND retrieves all items that score
``LEAST_SCORE`` or more and skips those that can't. A retrieved item counts as leaked if the text holds
at least ``LEAST_OVERLAP`` of the five-word shingles of its question, and of its answer.

Null or empty texts and items never match, and empty tables give no rows. Repeated items are reported each, items of equal
score all. Extra columns stay where rows are dropped and are left out of reports. Items are indexed in shards of bounded size, so
the index of one shard fits every task; words are weighed over all items, whatever their shard.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidyfeed.session import stage
from tidyfeed.tables import read_table

LEAST_SCORE = 0.5
LEAST_OVERLAP = 0.8
SHINGLE_WORDS = 5
# Saturation and length weight of BM25, blocks of an index, characters of items per shard.
K1, B = 1.2, 0.75
BLOCKS = 32
SHARD_CHARACTERS = 20_000_000
# ASCII signs and digits' neighbours separate words; everything beyond ASCII belongs to them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(WORD_BYTES).split()


def shingles(words: list[bytes]) -> set[bytes]:
    """Five-word shingles; fewer words are one shingle, none give none."""
    if len(words) < SHINGLE_WORDS:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))))


def overlap(part: list[bytes], words: list[bytes], held: set[bytes]) -> float:
    """Share of a part's shingles among those ``held`` by a text; a part shorter than a shingle is there or not."""
    if len(part) < SHINGLE_WORDS:
        return float(b" %b " % b" ".join(part) in b" %b " % b" ".join(words)) if part else 1.0
    own = shingles(part)
    return len(own & held) / len(own)


class ItemIndex:
    """Postings of item numbers with scaled BM25 impacts, and each word's highest impact in every block of items.

    Items should come ordered by length: impacts are alike in a block then, and its bounds are tight.
    """

    def __init__(self, items: list[list[bytes]], statistics: tuple[int, float, dict[bytes, int]] | None = None) -> None:
        """``statistics`` holds the number of all items, their mean length and the number that hold each word, if there are other shards."""
        found_in = Counter(word for words in items for word in set(words))
        total, mean, frequencies = statistics or (len(items), sum(map(len, items)) / max(1, len(items)), found_in)
        weight = {w: max(0.01, math.log((total - frequencies[w] + 0.5) / (frequencies[w] + 0.5))) for w in found_in}
        self.width = -(-len(items) // BLOCKS)
        self.postings: dict[bytes, tuple[list[int], list[float]]] = {w: ([], []) for w in found_in}
        self.highest = {w: np.zeros(BLOCKS, np.float32) for w in found_in}
        for number, words in enumerate(items):
            norm = K1 * (1 - B + B * len(words) / mean) if mean else K1
            impacts = {w: weight[w] * n * (K1 + 1) / (n + norm) for w, n in Counter(words).items()}
            whole = sum(impacts.values())
            for word, impact in impacts.items():
                numbers, values = self.postings[word]
                numbers.append(number)
                values.append(impact / whole)
                block = self.highest[word]
                block[number // self.width] = max(block[number // self.width], impact / whole)
        # A passage holds the longest item in one half, or most of it wherever it starts.
        self.passage = max([64, *map(len, items)])

    def retrieve(self, words: set[bytes], least: float = LEAST_SCORE) -> dict[int, float]:
        """All items that score ``least`` or more against a set of indexed words, by block-max WAND."""
        out: dict[int, float] = {}
        if not words:
            return out
        bounds = np.add.reduce([self.highest[w] for w in words])
        for block in np.flatnonzero(bounds >= least - 1e-4).tolist():
            self._scan(words, block, least, out)
        return out

    def _scan(self, words: set[bytes], block: int, least: float, out: dict[int, float]) -> None:
        """WAND over one block: only items that enough words' bounds add up to are scored."""
        end = (block + 1) * self.width
        cursors = []
        for word in words:
            if bound := float(self.highest[word][block]):
                numbers, values = self.postings[word]
                cursors.append([numbers[at := bisect_left(numbers, block * self.width)], at, bound, numbers, values])
        while cursors:
            cursors.sort(key=itemgetter(0))
            bound, pivot = 1e-4, None
            for number, _, highest, _, _ in cursors:
                bound += highest
                if bound >= least:
                    pivot = number
                    break
            if pivot is None:
                return
            score, left = 0.0, []
            for cursor in cursors:
                number, at, _, numbers, values = cursor
                if number <= pivot:
                    at = bisect_left(numbers, pivot, at)
                    if at < len(numbers) and numbers[at] == pivot:
                        score += values[at]
                        at += 1
                    cursor[0], cursor[1] = numbers[at] if at < len(numbers) else end, at
                if cursor[0] < end:
                    left.append(cursor)
            if score >= least:
                out[pivot] = score
            cursors = left

    def search(self, words: list[bytes]) -> dict[int, float]:
        """Best score of every item retrieved by any passage of a text."""
        best: dict[int, float] = {}
        known, step = self.postings.keys(), self.passage // 2
        for start in range(0, max(1, len(words) - step), step):
            for item, score in self.retrieve(known & set(words[start : start + self.passage])).items():
                best[item] = max(best.get(item, 0.0), score)
        return best


def split_item(text: str) -> tuple[str, str]:
    """An item's question and its answer: its last sentence, if it has several."""
    parts = re.split(r"(?<=[.!?:])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _item_statistics(items: DataFrame) -> tuple[DataFrame, int, float]:
    """``word, n`` over all items, the number of items and their mean length, counted on the executors."""

    @F.arrow_udf("array<binary>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(text.as_py()) for text in texts], pa.list_(pa.binary()))

    split = stage(items.select(words("item").alias("words")), "item-words")
    total, mean = split.agg(F.count("*"), F.avg(F.size("words"))).first()
    return stage(split.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "word-counts"), total, mean


def _searches(items: DataFrame, item_id: str, item: str) -> Iterator[Callable[[Column], Column]]:
    """One function per shard of items, from a text to the leaks in it; the next shard is indexed when it is asked for."""
    kind = T.ArrayType(
        T.StructType(
            [T.StructField("item_id", items.schema[item_id].dataType)]
            + [T.StructField(name, T.DoubleType()) for name in ("score", "question_overlap", "answer_overlap")]
        )
    )
    usable = items.select(F.col(item_id).alias("item_id"), F.col(item).alias("item")).filter(F.length("item") > 0)
    size = usable.agg(F.sum(F.length("item"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_CHARACTERS))
    counted = _item_statistics(usable) if shards > 1 else None
    for number in range(shards):
        shard = usable.filter(F.pmod(F.xxhash64("item"), F.lit(shards)) == number).orderBy("item_id", "item").collect()
        yield _search(sorted(shard, key=lambda row: len(words_of(row.item))), counted, kind)


def _search(shard: list[Row], counted: tuple[DataFrame, int, float] | None, kind: T.ArrayType) -> Callable[[Column], Column]:
    statistics = None
    if counted:
        frequencies, total, mean = counted
        own = frequencies.sparkSession.createDataFrame([(word,) for word in {word for row in shard for word in words_of(row.item)}], "word binary")
        statistics = total, mean, {bytes(row.word): row.n for row in frequencies.join(own, "word", "left_semi").collect()}
    index = ItemIndex([words_of(row.item) for row in shard], statistics)
    parts = [tuple(map(words_of, split_item(row.item))) for row in shard]
    ids = [row.item_id for row in shard]

    @F.arrow_udf(kind)
    def leaks(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            words, found = words_of(value.as_py() or ""), []
            retrieved = index.search(words)
            held = shingles(words) if retrieved else set()
            for number, score in retrieved.items():
                overlaps = [overlap(part, words, held) for part in parts[number]]
                if min(overlaps) >= LEAST_OVERLAP:
                    found.append(dict(zip(("item_id", "score", "question_overlap", "answer_overlap"), (ids[number], score, *overlaps))))
            out.append(found)
        return pa.array(out, to_arrow_type(kind))

    return leaks


def find_leaks(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """``key, item_id, score, question_overlap, answer_overlap``: one row per leaked item and text."""
    found = None
    for leaks in _searches(items, item_id, item):
        rows = df.select(key, F.explode(leaks(F.col(text))).alias("leak")).select(key, "leak.*")
        # With more than one shard each is searched for at once, so that a single index is held at a time.
        found = rows if found is None else stage(found, "leaks").unionByName(stage(rows, "leaks"))
    return found


def drop_leaks(df: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """The rows of ``df`` whose own text leaks no item, whatever their ids."""
    kept = None
    for leaks in _searches(items, item_id, item):
        kept = (df if kept is None else stage(kept, "not-leaked")).filter(F.size(leaks(F.col(text))) == 0)
    return kept


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"))

"""Token counts from a finite-state transducer compiled from a tokenizer file.

The tokenizer's split pattern becomes a deterministic transducer over classes of characters.
Its transitions say where a run of characters (a word, a digit, a contraction, a run of other
signs) begins; the transition that closes a run emits as many tokens as the vocabulary's merges
leave of that run. Text is dealt into short chunks. Every chunk is first read from all states at
once, which gives its state map; a parallel prefix scan composes the maps, so that each chunk's
entry state is known and all chunks emit together.

The tokenizer must lower-case, drop white space and split like the ``SPLIT_PATTERN`` below.
Null and empty texts have no tokens. The strings of special tokens count as one token each.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.tables import read_table

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Classes of characters. An apostrophe's class also tells how many letters of a contraction follow it.
SPACE, LETTER, NUMBER, OTHER, APOSTROPHE, APOSTROPHE_1, APOSTROPHE_2 = range(7)
# States: outside a run, in a word, in other signs, one or two letters before a contraction's end.
OUTSIDE, WORD, SIGNS, LAST_LETTER, TWO_LETTERS = range(5)
# Transitions by state (rows) and class (columns).
NEXT_STATE = np.array(
    [
        [OUTSIDE, WORD, OUTSIDE, SIGNS, SIGNS, LAST_LETTER, TWO_LETTERS],
        [OUTSIDE, WORD, OUTSIDE, SIGNS, SIGNS, LAST_LETTER, TWO_LETTERS],
        [OUTSIDE, WORD, OUTSIDE, SIGNS, SIGNS, SIGNS, SIGNS],
        [OUTSIDE] * 7,
        [LAST_LETTER] * 7,
    ],
    np.uint8,
)
# Whether a transition opens a run.
OPENS = np.array(
    [[0, 1, 1, 1, 1, 1, 1], [0, 0, 1, 1, 1, 1, 1], [0, 1, 1, 0, 0, 0, 0], [0] * 7, [0] * 7],
    bool,
)
# Characters per chunk, per pass over many texts, and remembered runs per Python worker.
CHUNK = 64
PASS_CHARACTERS = 1 << 20
REMEMBERED_RUNS = 400_000


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    import regex

    classes = np.full(0x110000, OTHER, np.uint8)
    text = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, text):
            classes[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    classes[0xD800:0xE000] = OTHER
    classes[ord("'")] = APOSTROPHE
    return classes


def run_starts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs open and where white space stands in an array of code points."""
    classes = character_classes()[codes]
    quotes = np.flatnonzero(classes == APOSTROPHE)
    after = np.concatenate([codes, np.zeros(2, codes.dtype)])
    first, second = after[quotes + 1], after[quotes + 2]
    classes[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
    pairs = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    classes[quotes[pairs]] = APOSTROPHE_2

    chunks = -(-len(codes) // CHUNK)
    symbols = np.zeros(chunks * CHUNK, np.uint8)
    symbols[: len(codes)] = classes
    symbols = np.ascontiguousarray(symbols.reshape(chunks, CHUNK).T)
    step, opens = NEXT_STATE.ravel(), OPENS.ravel()

    maps = np.repeat(np.arange(5, dtype=np.uint8)[:, None], chunks, axis=1)
    for row in symbols:
        maps = step[maps * np.uint8(7) + row]
    width = 1
    while width < chunks:  # after each turn a map spans twice as many chunks
        maps[:, width:] = np.take_along_axis(maps[:, width:], maps[:, :-width].copy(), axis=0)
        width *= 2
    state = np.concatenate([np.zeros(1, np.uint8), maps[OUTSIDE, :-1]])
    opened = np.empty(symbols.shape, bool)
    for i, row in enumerate(symbols):
        taken = state * np.uint8(7) + row
        opened[i] = opens[taken]
        state = step[taken]
    return np.flatnonzero(opened.T.ravel()[: len(codes)]), np.flatnonzero(classes == SPACE)


class RunWeights(dict):
    """Tokens emitted when a run closes, worked out from the vocabulary's merges when first seen."""

    def __init__(self, path: str) -> None:
        import json

        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        self.special = re.compile("|".join(re.escape(token["content"]) for token in added) or r"(?!)")
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, run: str) -> int:
        if len(self) > REMEMBERED_RUNS:
            self.clear()
        count = self[run] = len(self.tokenizer.model.tokenize(self.as_bytes.pre_tokenize_str(run)[0][0]))
        return count

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; no run spans two texts."""
        joined = " ".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, spaces = run_starts(codes)
        stops = np.append(starts[1:], len(codes))
        blank = np.append(spaces, len(codes))
        stops = np.minimum(stops, blank[np.searchsorted(spaces, starts)])
        runs = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        total = np.concatenate([[0], np.cumsum(np.fromiter(map(self.__getitem__, runs), np.int64, len(runs)))])
        ends = np.cumsum([len(text) + 1 for text in texts])
        return np.diff(total[np.searchsorted(starts, np.concatenate([[0], ends]))])


def _lower(text: str) -> str:
    """Composed and lower-cased letter by letter, without the special form of a word's last sigma."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _pieces(text: str) -> Iterator[str]:
    """A text in parts of bounded length that end before white space, where any state ends."""
    start = 0
    while len(text) - start > PASS_CHARACTERS:
        cut = re.compile(r"[ \t\n\r]").search(text, start + PASS_CHARACTERS)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@functools.cache
def _weights(path: str) -> RunWeights:
    return RunWeights(path)


def count_texts(texts: Iterator[str | None], path: str) -> list[int]:
    """Tokens of each text under the tokenizer file at ``path``."""
    weights = _weights(path)
    counts: list[int] = []
    waiting: list[str] = []
    owners: list[int] = []

    def flush() -> None:
        if waiting:
            for owner, n in zip(owners, weights.count(waiting).tolist()):
                counts[owner] += n
        waiting.clear()
        owners.clear()

    size = 0
    for i, text in enumerate(texts):
        parts = weights.special.split(text or "")
        counts.append(len(parts) - 1)
        for part in parts:
            for piece in _pieces(_lower(part)):
                waiting.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= PASS_CHARACTERS:
                    flush()
                    size = 0
    flush()
    return counts


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) of a text column; ``tokenizer`` is a file readable on every executor."""

    @F.arrow_udf("long")
    def counts_of(texts: pa.Array) -> pa.Array:
        return pa.array(count_texts((value.as_py() for value in texts), tokenizer), pa.int64())

    return df.withColumn("n_tokens", counts_of(F.col(text)))


def token_lengths(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )

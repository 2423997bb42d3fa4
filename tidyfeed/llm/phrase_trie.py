"""Counts of word windows, kept in a trie of hash tables that is written out whole when it is full.

Windows are counted in two turns: words and pairs first, then windows of three and four words in which every pair is frequent, as
no phrase can be more frequent than a part of it. The frequent pairs are told by a filter of fixed size. It may let rare
pairs through, which costs room but changes no count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 4
# Word numbers take 21 bits, so that the rest of a window fits one integer.
BITS = 21
MOST_WORDS = 1 << 19
# Windows held before the trie is written out, and those in one hash table before it bursts.
MOST_WINDOWS = 1 << 20
MOST_IN_TABLE = 1 << 14
CHUNK_BYTES = 1 << 20
FILTER_BITS = 27

# An end of a piece; no byte of a UTF-8 text equals it.
END = b"\xff"
BREAKS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(range(65, 91))
NORMAL = bytes.maketrans(_LETTERS + b"\t" + BREAKS, _LETTERS.lower() + b" " + END * len(BREAKS))


def pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Places in the filter of frequent pairs, from the checksums of both words."""
    return (first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - FILTER_BITS)


def filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``phrase``, pairs of words: ``word, bits`` of the filter, 64 bits to a word."""
    for batch in batches:
        pairs = [phrase.split(b" ") for phrase in batch["phrase"].to_pylist()]
        places = pair_places(*(np.array([crc32(pair[side]) for pair in pairs], np.uint64) for side in (0, 1)))
        bits = (np.uint64(1) << (places & np.uint64(63))).view(np.int64)
        yield pa.record_batch([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(bits)], ["word", "bits"])


RUN = pa.schema([("lang", pa.string()), ("head", pa.binary()), ("third", pa.binary()), ("fourth", pa.binary()), ("n", pa.int64())])


class WindowTrie:
    """Counts words with those that follow them in their piece of text: pairs, or with a filter of pairs what is longer.

    The first level is the window's first word; below it lies a hash table of the other words. A table that grows
    large bursts into one table for each second word.
    """

    def __init__(self, frequent: np.ndarray | None = None) -> None:
        self.frequent = frequent
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__, {END: 0})
        self.tables: defaultdict[int, defaultdict[int, int]] = defaultdict(lambda: defaultdict(int))
        self.burst = np.zeros(1024, bool)
        self.sums = np.zeros(1024, np.uint64)
        self.known = 1
        self.room = MOST_WINDOWS

    def add(self, words: list[bytes]) -> None:
        """Count the windows at all words but the last three, which only complete the windows before them."""
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > len(self.burst):
            self.burst, self.sums = (np.concatenate([old, np.zeros(len(self.numbers), old.dtype)]) for old in (self.burst, self.sums))
        first, second, third, fourth = (ids[i : len(ids) - 3 + i] for i in range(WINDOW))
        if self.frequent is None:
            third = fourth = np.zeros_like(first)
            counted = first > 0
        else:
            pairs = self._frequent_pairs(ids, words)
            counted = pairs[:-2] & pairs[1:-1]
            fourth = np.where(pairs[2:], fourth, 0)
        table = (first << BITS | self.burst[first] * second)[counted]
        rest = (second << 2 * BITS | third << BITS | fourth)[counted]
        tables = self.tables
        for place, key in zip(table.tolist(), rest.tolist()):
            tables[place][key] += 1
        self.room -= len(rest)

    def _frequent_pairs(self, ids: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Whether each word and the next are a pair that the filter holds."""
        for i in np.flatnonzero(ids >= self.known).tolist():
            self.sums[ids[i]] = crc32(words[i])
        self.known = len(self.numbers)
        places = pair_places(self.sums[ids[:-1]], self.sums[ids[1:]])
        held = self.frequent[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63)) & np.uint64(1)
        return (held > 0) & (ids[:-1] > 0) & (ids[1:] > 0)

    def full(self) -> bool:
        """Whether the trie must be written out; large tables burst meanwhile."""
        if self.room <= 0:
            large = [place for place, table in self.tables.items() if len(table) > MOST_IN_TABLE and not self.burst[place >> BITS]]
            for place in large:
                self.burst[place >> BITS] = True
                for key, n in self.tables.pop(place).items():
                    self.tables[place | key >> 2 * BITS][key] = n
            held = sum(map(len, self.tables.values()))
            self.room = MOST_WINDOWS - held if held < 0.8 * MOST_WINDOWS else 0
        return self.room <= 0 or len(self.numbers) > MOST_WORDS

    def runs(self, lang: str) -> Iterator[pa.RecordBatch]:
        """All windows in word order, subtree by subtree, and in the first turn each word with its count; empties the trie."""
        sizes = np.fromiter(map(len, self.tables.values()), np.int64, len(self.tables))
        total = int(sizes.sum())
        first = np.repeat(np.fromiter(self.tables, np.int64, len(sizes)) >> BITS, sizes)
        rest = np.fromiter(chain.from_iterable(self.tables.values()), np.int64, total)
        n = np.fromiter(chain.from_iterable(table.values() for table in self.tables.values()), np.int64, total)
        words = pa.array(list(self.numbers), pa.binary())
        self.clear()
        words = pc.if_else(pc.equal(words, END), b"", words)
        order = pc.array_sort_indices(words).to_numpy()
        words, place = words.take(pa.array(order)), np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        mask = (1 << BITS) - 1
        first, second = place[first], place[rest >> 2 * BITS]
        tail = place[rest >> BITS & mask] << BITS | place[rest & mask]
        lead = first << BITS | second
        sort = np.lexsort((tail, lead))
        lead, tail, n = lead[sort], tail[sort], n[sort]

        starts = np.flatnonzero(np.diff(lead >> BITS, prepend=-1))
        if len(starts) and self.frequent is None:
            yield _run(lang, words, lead[starts] >> BITS << BITS, np.zeros(len(starts), np.int64), np.add.reduceat(n, starts))
        follows = lead & mask > 0
        lead, tail, n = lead[follows], tail[follows], n[follows]
        for i in range(0, len(n), 1 << 17):
            part = slice(i, i + (1 << 17))
            yield _run(lang, words, lead[part], tail[part], n[part])


def _run(lang: str, words: pa.Array, lead: np.ndarray, tail: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    mask = (1 << BITS) - 1
    first, second, third, fourth = (words.take(pa.array(ids)) for ids in (lead >> BITS, lead & mask, tail >> BITS, tail & mask))
    pair = pc.if_else(pa.array(lead & mask > 0), pc.binary_join_element_wise(first, second, b" "), first)
    return pa.record_batch([pa.repeat(pa.scalar(lang), len(n)), pair, third, fourth, pa.array(n)], schema=RUN)


def count_windows(batches: Iterator[pa.RecordBatch], frequent: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """From ``lang, text`` (as bytes): runs of ``lang, head, third, fourth, n``.

    ``head`` holds a window's first two words, ``third`` and ``fourth`` the others, empty where there is none. Without the
    filter ``frequent`` words and pairs are counted, with it only what is longer.
    """
    tries: dict[str, WindowTrie] = {}
    for batch in batches:
        texts: dict[str, list[bytes]] = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if text.is_valid:
                texts[lang].append(text.as_py())
        for lang, values in texts.items():
            trie = tries.setdefault(lang, WindowTrie(frequent))
            for words in _stretches(values):
                trie.add(words)
                if trie.full():
                    yield from trie.runs(lang)
        # Many languages share the room.
        if sum(MOST_WINDOWS - trie.room for trie in tries.values()) > 2 * MOST_WINDOWS or len(tries) > 64:
            for lang, trie in tries.items():
                yield from trie.runs(lang)
            tries.clear()
    for lang, trie in tries.items():
        yield from trie.runs(lang)


def _stretches(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The words of texts with marks at the ends of pieces, in lists that overlap by three words."""
    carried: list[bytes] = []
    group: list[bytes] = []
    size = 0
    for i, text in enumerate(texts, 1):
        group.append(text)
        size += len(text)
        if size < CHUNK_BYTES and i < len(texts):
            continue
        data = END.join(group).translate(NORMAL) + END
        group, size, start = [], 0, 0
        while start < len(data):
            end = data.find(b" ", start + CHUNK_BYTES)
            end = len(data) if end < 0 else end
            words = carried + data[start:end].replace(END, b" " + END + b" ").split()
            start = end
            if len(words) > 3:
                yield words
            carried = words[-3:]
    yield carried + [END] * 3


def merge_runs(least: int, longer: bool):
    """A function that adds up sorted runs and keeps phrases found ``least`` times, one batch at a time.

    It gives ``lang, words, phrase, n`` for words and pairs, with rows without words for the number of all words, or for what is ``longer``.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = defaultdict(int)
        # Per phrase length the last phrase so far, which the next batch may go on with.
        open_runs: dict[int, tuple[tuple, int]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {name: batch[name] for name in batch.schema.names}
            n = batch["n"].to_numpy()
            if not longer:
                single = pc.equal(pc.find_substring(columns["head"], b" "), -1).to_numpy(zero_copy_only=False)
                for lang in pc.unique(columns["lang"]).to_pylist():
                    totals[lang] += int(n[single & pc.equal(columns["lang"], lang).to_numpy(zero_copy_only=False)].sum())
            changed = np.zeros(len(n), bool)
            changed[0] = True
            levels = [(("lang", "head", "third"), 3), (("fourth",), 4)] if longer else [(("lang", "head"), 2)]
            for names, length in levels:
                for name in names:
                    column = columns[name]
                    changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                starts = np.flatnonzero(changed)
                sums = np.add.reduceat(n, starts)
                kept = [(starts[i], sums[i]) for i in np.flatnonzero(sums >= least) if 0 < i < len(starts) - 1]
                ends = [(starts[0], sums[0])] + ([(starts[-1], sums[-1])] if len(starts) > 1 else [])
                found = []
                for row, value in ends[:1] + kept + ends[1:]:
                    key = tuple(columns[name][int(row)].as_py() for name in ("lang", "head", "third", "fourth")[:length])
                    if length in open_runs and open_runs[length][0] == key:
                        value += open_runs.pop(length)[1]
                    elif length in open_runs:
                        found.append(open_runs.pop(length))
                    open_runs[length] = (key, int(value))
                yield _phrases(found, length, least)
        for length, last in open_runs.items():
            yield _phrases([last], length, least)
        yield pa.record_batch([list(totals), [0] * len(totals), [b""] * len(totals), list(totals.values())], schema=PHRASES)

    return merge


PHRASES = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.binary()), ("n", pa.int64())])


def _phrases(runs: list[tuple[tuple, int]], length: int, least: int) -> pa.RecordBatch:
    rows = [(key[0], b" ".join(key[1:]), n) for key, n in runs if n >= least and (length == 2 or key[-1])]
    columns = [[lang for lang, _, _ in rows], [phrase.count(b" ") + 1 for _, phrase, _ in rows], [phrase for _, phrase, _ in rows], [n for _, _, n in rows]]
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(columns, PHRASES)], schema=PHRASES)

"""Collocations against counts in plain dictionaries. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tidyfeed.llm import phrase_trie
from tidyfeed.llm.collocations import collocations

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def counted(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    out = []
    for lang, found in counts.items():
        candidates = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        longer = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        scored = []
        for phrase, a in candidates.items():
            if 100 * longer[phrase] < 80 * a:
                parts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(parts))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["New", "york", "new", "of", "the", "é", "日本", "x\x01y", "a", "B", "city", "\x00"]
    ends = [" ", " ", " ", " ", "\t", ". ", ",", "\n", "  ", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(0, 400))) for _ in range(60)]
    texts += [None, "", " \t", "...", "the united states of America " * 200, "United States. " * 40]
    return [(i, text, ["en", "de", None][i % 3], "clash", "clash") for i, text in enumerate(texts)]


@pytest.mark.parametrize("windows, table, chunk", [(1 << 20, 1 << 14, 1 << 20), (300, 20, 50)])
def test_equals_plain_counts(rows, windows, table, chunk, monkeypatch):
    """Also when tables burst and the trie is written out again and again."""
    monkeypatch.setattr(phrase_trie, "MOST_WINDOWS", windows)
    monkeypatch.setattr(phrase_trie, "MOST_IN_TABLE", table)
    monkeypatch.setattr(phrase_trie, "CHUNK_BYTES", chunk)
    texts = [(lang or "und", (text or "").encode()) for _, text, lang, _, _ in rows]
    batch = pa.record_batch([pa.array([lang for lang, _ in texts]), pa.array([text for _, text in texts])], ["lang", "text"])

    def merged(frequent, names):
        runs = pa.Table.from_batches(phrase_trie.count_windows([batch, batch], frequent), phrase_trie.RUN)
        runs = runs.sort_by([(name, "ascending") for name in names]).select([*names, "n"])
        return pa.Table.from_batches(phrase_trie.merge_runs(5, frequent is not None)(runs.to_batches(max_chunksize=7)), phrase_trie.PHRASES)

    short = merged(None, ["head", "lang"])
    pairs = short.filter(pc.equal(short["words"], 2))
    frequent = np.zeros(1 << phrase_trie.FILTER_BITS - 6, np.uint64)
    for part in phrase_trie.filter_words(pairs.to_batches()):
        np.bitwise_or.at(frequent, part["word"].to_numpy(), part["bits"].to_numpy().view(np.uint64))
    merged = short.to_pylist() + merged(frequent, ["head", "lang", "third", "fourth"]).to_pylist()
    want = Counter()
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", text.decode().translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            want[lang, 0, b""] += 2 * len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    want[lang, size, " ".join(words[i : i + size]).encode()] += 2
    got = Counter()
    for row in merged:
        got[row["lang"], row["words"], row["phrase"]] += row["n"]
    assert got == {key: n for key, n in want.items() if n >= 5 or key[1] == 0}


def test_ranks_and_scores(spark, rows):
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(6), least=8, top=25).collect()
    assert sorted(map(tuple, got)) == counted([(lang, text) for _, text, lang, _, _ in rows], 8, 25)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0

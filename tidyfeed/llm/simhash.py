"""Near-duplicate texts by SimHash, linked through a Gray-order hierarchical index.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its word shingles.
Distinct fingerprints are sorted by Gray rank, so that neighbours share most of their bits, and dealt
into blocks. An index node keeps the bits that all fingerprints below it share; a search adds up the
differences from those bits on the way down and leaves out every group that is already too far. The
nodes over whole blocks tell which blocks a fingerprint must visit, the nodes within a block find its
links there. Blocks return spanning forests, not pairs, and repeated star contraction joins them into
components.

A text with fewer words than a shingle hashes as a whole. Null texts and texts without words have
fingerprint zero, which links like any other. Rows that share an id are one document. A null id takes
part in its component but never names it, unless no other id is there. Columns named like an output
column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.session import stage
from tidyfeed.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 2
# Fingerprints per block, and bounds on the number of blocks, whose nodes every task holds.
BLOCK_ROWS = 1 << 16
LEAST_BLOCKS, MOST_BLOCKS = 32, 1 << 16
FAN_OUT = 4
# Fingerprints searched at a time.
SEARCH_ROWS = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's lower-case word shingles."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingles = iter(words)
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SEARCH_ROWS):
        bits = np.unpackbits(hashes[at : at + SEARCH_ROWS].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash`` (long) of a text column."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py() or "", shingle_words) for value in texts], pa.int64())

    return df.withColumn("simhash", fingerprints(F.col(text)))


def gray_rank(simhash: Column) -> Column:
    """Place of a fingerprint in Gray order, as a signed number that sorts like it."""
    for shift in (1, 2, 4, 8, 16, 32):
        simhash = simhash.bitwiseXOR(F.shiftrightunsigned(simhash, shift))
    return simhash.bitwiseXOR(F.lit(-(1 << 63)))


class GrayIndex:
    """Nodes over groups given in Gray order by the AND and the OR of their fingerprints."""

    def __init__(self, ones: np.ndarray, some: np.ndarray) -> None:
        self.levels = [(ones, some)]
        while len(self.levels[-1][0]) > FAN_OUT:
            ones, some = self.levels[-1]
            starts = np.arange(0, len(ones), FAN_OUT)
            self.levels.append((np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(some, starts)))

    def search(self, queries: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, group) whose shared bits differ from the query in ``most_bits`` at most."""
        asked = np.repeat(np.arange(len(queries)), len(self.levels[-1][0]))
        nodes = np.tile(np.arange(len(self.levels[-1][0])), len(queries))
        for level in reversed(range(len(self.levels))):
            ones, some = self.levels[level]
            query = queries[asked]
            near = np.bitwise_count((query & ~some[nodes]) | (~query & ones[nodes])) <= most_bits
            asked, nodes = asked[near], nodes[near]
            if level:
                below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                asked = np.repeat(asked, FAN_OUT)
                there = below < len(self.levels[level - 1][0])
                asked, nodes = asked[there], below[there]
        return asked, nodes


def spanning_labels(size: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """For each of ``size`` points the smallest point linked to it, given pairs ``a, b`` and earlier labels."""
    label = np.arange(size) if label is None else label
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (further := label[label])).any():
            label = further
    return label


def _links(index: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a, b`` between fingerprints of a table ``simhash, block``, as a spanning forest per block."""
    nodes = index.groupBy("block").agg(F.bit_and("simhash").alias("ones"), F.bit_or("simhash").alias("some")).orderBy("block").collect()
    blocks = np.array([row.block for row in nodes])
    ones, some = (np.array([row[i] for row in nodes], np.int64).view(np.uint64) for i in (1, 2))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = GrayIndex(ones, some)
        for batch in batches:
            for at in range(0, len(batch), SEARCH_ROWS):
                part = batch.slice(at, SEARCH_ROWS)
                prints, own = (part.column(i).to_numpy() for i in (0, 1))
                asked, found = upper.search(prints.view(np.uint64), most_bits)
                # Of two blocks, the fingerprints of the first visit the second.
                due = blocks[found] >= own[asked]
                asked, target = asked[due], blocks[found[due]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(target, pa.int32()), pa.array(prints[asked]), pa.array(target == own[asked])], ["block", "simhash", "lives"]
                )

    def forest(table: pa.Table) -> pa.Table:
        prints, lives = table["simhash"].to_numpy(), table["lives"].to_numpy()
        prints = np.concatenate([prints[lives], prints[~lives]])
        residents = int(lives.sum())
        rank = prints[:residents].view(np.uint64).copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        order = np.argsort(rank)
        living = prints[:residents][order].view(np.uint64)
        inner, label = GrayIndex(living, living), None
        for at in range(0, len(prints), SEARCH_ROWS):
            asked, found = inner.search(prints[at : at + SEARCH_ROWS].view(np.uint64), most_bits)
            label = spanning_labels(len(prints), asked + at, order[found], label)
        joined = np.flatnonzero(label != np.arange(len(prints)))
        return pa.table({"a": prints[joined], "b": prints[label[joined]]})

    visited = index.select("simhash", "block").mapInArrow(visits, "block int, simhash long, lives boolean")
    return visited.groupBy("block").applyInArrow(forest, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every end of the links ``a, b``: the smallest node it is connected to.

    Large and small stars take turns: every node passes its smallest neighbour on to its larger, then
    to its smaller neighbours, until each component is one star.
    """

    def stars(edges: DataFrame, large: bool) -> DataFrame:
        high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
        sides = edges.select(high, low)
        if large:
            sides = sides.unionByName(sides.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = sides.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        told = sides.join(least, "u").filter(F.col("v") > F.col("u") if large else F.col("v") != F.col("m"))
        out = told.select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not large:
            out = out.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return out.filter("a != b").distinct()

    state = lambda edges: edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stage(links, "links")
    before, now = None, state(edges)
    while before != now:
        edges = stage(stars(stage(stars(edges, True), "large-stars"), False), "small-stars")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """``key, simhash, component_id`` per row: texts are linked if fingerprints differ in ``most_bits`` at most.

    ``component_id`` is the smallest key reachable over links, the row's own included.
    """
    marked = stage(add_fingerprints(df.select(key, text), text, shingle_words).select(key, "simhash"), "fingerprints")
    blocks = min(MOST_BLOCKS, max(LEAST_BLOCKS, -(-marked.count() // BLOCK_ROWS)))
    distinct = marked.groupBy("simhash").agg(F.min(key).alias("_least"))
    ordered = distinct.repartitionByRange(blocks, gray_rank(F.col("simhash"))).withColumn("block", F.spark_partition_id())
    index = stage(ordered, "gray-order")
    roots = connected(_links(index, most_bits))
    rooted = index.join(roots, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "_least", F.coalesce("root", "simhash").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("_least").alias("component_id"))
    components = stage(rooted.join(named, "root").select("simhash", "component_id"), "components")
    return marked.join(components, "simhash").select(key, "simhash", "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")

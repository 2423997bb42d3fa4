"""Removal of long byte strings that an earlier text already holds, by blockwise sorting of their fingerprints.

Sorting all suffixes of a corpus at once takes many times its size. Here only the fingerprints of
strings that can tie over ``SPAN`` bytes are sorted, one block of them at a time. A difference cover picks 5 of every 21
positions, such that any two suffixes have a shift below 21 that takes both onto picked positions. So
if two texts share a span, they share the shorter string at some picked position. Comparing the strings
at picked positions first leaves few candidates; these are dealt into blocks by fingerprint, and each block is
sorted to find, for every string, the smallest text id that holds it.

Texts travel in packs of bounded size. A pack names every distinct string once, with its smallest id,
and gets one bit back. Strings are compared by 64-bit fingerprints.

Null texts are empty. Texts shorter than a span never change. Texts with equal ids don't remove each other's
bytes. A null id counts as larger than any other. Ids are whole numbers.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.session import drop_stage, shuffles_freed, stage
from tidyfeed.tables import read_table

SPAN = 50
# The differences of these positions give every remainder of the modulus once.
MODULUS, COVER = 21, (0, 1, 4, 14, 16)
# Bytes of texts per pack, fingerprints per block, and turns (a power of two) in which the blocks are sorted.
PACK_BYTES = 1 << 20
BLOCK_KEYS = 1 << 21
TURNS = 2
LEAST_BLOCKS = 32
LAST_ID = np.iinfo(np.int64).max

PACK = "pack long, ids binary, sizes binary, body binary"
BASE = 0x9E3779B97F4A7C13
MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def rolling(codes: np.ndarray, depth: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``depth`` bytes from every position that has as many."""
    if len(codes) < depth:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << (len(codes) - 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values()[codes] * up[: len(codes)])])
    keys = (sums[depth:] - sums[:-depth]) * down[: len(codes) - depth + 1]
    keys ^= keys >> np.uint64(32)
    keys *= MIX
    return keys ^ keys >> np.uint64(29)


class Pack:
    """Texts in order of their ids, as one array of bytes."""

    def __init__(self, ids: bytes, sizes: bytes, body: bytes) -> None:
        import zstandard

        self.ids, self.sizes = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64)
        self.total = int(self.sizes.sum())
        self.codes = np.frombuffer(zstandard.decompress(body) if self.total else b"", np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)
        self.offset = np.arange(self.total) - self.starts[self.owner]
        self.left = self.sizes[self.owner] - self.offset

    def picked(self) -> np.ndarray:
        """Positions in the cover from which the shorter string fits."""
        return np.flatnonzero(np.isin(np.arange(MODULUS), COVER)[self.offset % MODULUS] & (self.left > SPAN - MODULUS))


class Strings:
    """The distinct strings at some positions of a pack, in order of first appearance: all, or those of one turn's blocks."""

    def __init__(self, pack: Pack, places: np.ndarray, depth: int, blocks: int, turn: int | None = None) -> None:
        found = rolling(pack.codes, depth)[places] if len(places) else np.zeros(0, np.uint64)
        if turn is not None:
            due = found & np.uint64(TURNS - 1) == turn
            places, found = places[due], found[due]
        keys, first, which = np.unique(found, return_index=True, return_inverse=True)
        order = np.argsort(first)
        slot = np.empty_like(order)
        slot[order] = np.arange(len(order))
        self.keys, self.which = keys[order], slot[which]
        self.first = pack.owner[places[first[order]]]
        # Members of each block, in order.
        block = (self.keys & np.uint64(blocks - 1)).astype(np.int64)
        self.members = np.argsort(block, kind="stable")
        self.ends = np.cumsum(np.bincount(block, minlength=blocks))

    def of(self, block: int) -> np.ndarray:
        return self.members[self.ends[block - 1] if block else 0 : self.ends[block]]

    def answered(self, replies: pa.Table) -> np.ndarray:
        """One bit per string from the replies of all blocks."""
        yes = np.zeros(len(self.keys), bool)
        for block, bits in zip(replies["block"].to_pylist(), replies["bits"].to_pylist()):
            members = self.of(block)
            yes[members] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(members))
        return yes


def mark_places(marks: np.ndarray) -> bytes:
    import zstandard

    return zstandard.compress(np.packbits(marks).tobytes(), 1)


def marked_places(packed: bytes, size: int) -> np.ndarray:
    import zstandard

    return np.flatnonzero(np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8), count=size)) if size else np.zeros(0, np.int64)


def make_packs(df: DataFrame, key: str, text: str) -> DataFrame:
    """Gather the texts of each partition into packs of about ``PACK_BYTES``."""

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        waiting: list[tuple[int, bytes]] = []
        size = 0

        def packed() -> pa.RecordBatch:
            waiting.sort(key=lambda row: row[0])
            ids, bodies = zip(*waiting)
            columns = [np.array(ids, np.int64).tobytes(), np.array(list(map(len, bodies)), np.int64).tobytes(), zstandard.compress(b"".join(bodies), 1)]
            return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["ids", "sizes", "body"])

        for batch in batches:
            for row_id, value in zip(batch.column(0), batch.column(1)):
                content = value.as_py() or b""
                waiting.append((LAST_ID if row_id.as_py() is None else row_id.as_py(), content))
                size += len(content)
                if size >= PACK_BYTES:
                    yield packed()
                    waiting, size = [], 0
        if waiting:
            yield packed()

    texts = df.select(F.col(key).cast("long"), F.col(text).cast("binary"))
    return texts.mapInArrow(packs, PACK.partition(", ")[2]).select(F.monotonically_increasing_id().alias("pack"), "*")


def ask(packs: DataFrame, strings: Callable[[dict, int], tuple[Pack, Strings]], blocks: int, by_id: bool) -> list[DataFrame]:
    """Sort the packs' strings block by block and reply ``pack, block, bits``.

    A bit says whether another pack holds the string; with ``by_id``, whether one holds it in a text with a smaller id.
    """
    width = 8 if by_id else 6  # a first ranking only has to leave few candidates

    def questions(turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    (row,) = batch.slice(i, 1).to_pylist()
                    pack, found = strings(row, turn)
                    due = [b for b in range(turn, blocks, TURNS) if len(found.of(b))]
                    keys = [found.keys[found.of(b)].view(np.uint8).reshape(-1, 8)[:, 8 - width :].tobytes() for b in due]
                    ids = [pack.ids[found.first[found.of(b)]].tobytes() if by_id else b"" for b in due]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(due, pa.int32()), pa.array([row["pack"]] * len(due), pa.int64()), pa.array(keys, pa.binary()), pa.array(ids, pa.binary())],
                        ["block", "pack", "keys", "ids"],
                    )

        return name

    def sort_block(table: pa.Table) -> pa.Table:
        parts = table["keys"].to_pylist()
        counts = [len(part) // width for part in parts]
        wide = np.zeros((sum(counts), 8), np.uint8)
        wide[:, :width] = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
        keys = wide.view(np.uint64).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        yes = np.empty(len(keys), bool)
        if by_id:
            ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
            yes[order] = np.repeat(np.minimum.reduceat(ids[order], starts), sizes) < ids[order]
        else:
            yes[order] = np.repeat(sizes > 1, sizes)
        bits = [np.packbits(part).tobytes() for part in np.split(yes, np.cumsum(counts)[:-1])]
        return pa.table({"pack": table["pack"], "block": table["block"], "bits": pa.array(bits, pa.binary())})

    return [
        stage(
            packs.mapInArrow(questions(turn), "block int, pack long, keys binary, ids binary")
            .groupBy("block")
            .applyInArrow(sort_block, "pack long, block int, bits binary"),
            "replies",
        )
        for turn in range(TURNS)
    ]


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, removed, kept`` per row.

    ``removed`` lists the maximal runs ``start, end`` of bytes covered by a string of ``SPAN`` bytes that also starts in a
    text with a smaller id; ``kept`` holds all other bytes. Strings are judged on the texts as given.
    """
    packs = stage(make_packs(df, key, text), "packs")
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 << max(LEAST_BLOCKS, size * len(COVER) // MODULUS // BLOCK_KEYS).bit_length() - 1

    def picked(row: dict, turn: int | None = None) -> tuple[Pack, Strings]:
        pack = Pack(row["ids"], row["sizes"], row["body"])
        return pack, Strings(pack, pack.picked(), SPAN - MODULUS + 1, blocks, turn)

    def tied(row: dict, turn: int | None = None) -> tuple[Pack, Strings]:
        pack = Pack(row["ids"], row["sizes"], row["body"])
        return pack, Strings(pack, marked_places(row["tied"], pack.total), SPAN, blocks, turn)

    def mark(left: pa.Table, replies: pa.Table) -> pa.Table:
        """Mark the suffixes that reach a shared string at a picked position within their first bytes."""
        marks = []
        for row in left.to_pylist():
            pack, found = picked(row)
            places, shared = pack.picked(), found.answered(replies)
            shared[found.which[pack.owner[places] != found.first[found.which]]] = True
            near = np.zeros(pack.total + MODULUS + 1, np.int32)
            near[places[shared[found.which]] + 1] = 1
            near = np.cumsum(near)
            marks.append(mark_places((near[MODULUS : MODULUS + pack.total] > near[: pack.total]) & (pack.left >= SPAN)))
        return left.append_column("tied", pa.array(marks, pa.binary()))

    def cut(left: pa.Table, replies: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist():
            pack, found = tied(row)
            places = marked_places(row["tied"], pack.total)
            earlier = found.answered(replies)[found.which] | (pack.ids[pack.owner[places]] > pack.ids[found.first[found.which]])
            change = np.zeros(pack.total + 1, np.int32)
            change[places[earlier]] += 1
            np.subtract.at(change, places[earlier] + SPAN, 1)
            gone = np.cumsum(change)[: pack.total] > 0
            for row_id, start, length in zip(pack.ids.tolist(), pack.starts.tolist(), pack.sizes.tolist()):
                own = gone[start : start + length]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).reshape(-1, 2)
                runs = [{"start": a, "end": b} for a, b in edges.tolist()]
                rows.append((None if row_id == LAST_ID else row_id, length, runs, pack.codes[start : start + length][~own].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["key", "n_bytes", "removed", "kept"])

    def gather(packs: DataFrame, replies: list[DataFrame], work: Callable, schema: str) -> DataFrame:
        told = functools.reduce(DataFrame.unionByName, replies)
        return packs.groupBy("pack").cogroup(told.groupBy("pack")).applyInArrow(work, schema)

    with shuffles_freed(df.sparkSession):
        shared = ask(packs, picked, blocks, by_id=False)
        marked = stage(gather(packs, shared, mark, f"{PACK}, tied binary"), "tied-packs")
        for table in (packs, *shared):
            drop_stage(table)
        earlier = ask(marked, tied, blocks, by_id=True)
    done = gather(marked, earlier, cut, "key long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return done.withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to earlier documents, and a digest of what stays."""
    found = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge ranks. It is serialised here straight into a
sentencepiece BPE model: every byte becomes one printable character, a piece's score is its
negative rank, and normalisation is the identity. sentencepiece then merges the same pairs in
the same order as any byte-level BPE encoder. Texts are first cut by the vocabulary's split
pattern and each cut piece is encoded on its own; decoding looks ids up in the inverse table.

Null text encodes as empty text. Empty text has no ids. Columns named like an output column
are replaced.
"""

from __future__ import annotations

import base64
import functools
import os
import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.tables import read_table

# The split pattern that belongs to the rank files. White space is spelled as its Unicode property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# One printable character per byte value.
BYTE_CHARACTERS = {byte: chr(0x100 + byte) for byte in range(256)}
# Pieces remembered per Python worker; the memory is dropped and refilled beyond this.
REMEMBERED_PIECES = 400_000


def read_ranks(path: str) -> list[bytes]:
    """The byte string of every id, in id order, from a base64 rank file."""
    with open(path, "rb") as file:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, file))}
    return [ranked[i] for i in range(len(ranked))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a 32-bit float or a variable-length integer."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the positions in ``tokens``."""
    pieces = [
        _field(1, _field(1, token.decode("latin-1").translate(BYTE_CHARACTERS).encode()) + _field(2, float(-rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class PieceIds(dict):
    """Packed ids (little-endian unsigned 32-bit) of split pieces, encoded when first seen."""

    def __init__(self, tokens: list[bytes]) -> None:
        import regex
        import sentencepiece

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.whole = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}

    def encode(self, text: str) -> bytes:
        pieces = self.split(text)
        new = [piece for piece in set(pieces) if piece not in self]
        if new:
            if len(self) > REMEMBERED_PIECES:
                self.clear()
                new = list(set(pieces))
            raw = [piece.encode() for piece in new]
            rest = [i for i, piece in enumerate(raw) if piece not in self.whole]
            self.update((piece, self.whole[r]) for piece, r in zip(new, raw) if r in self.whole)
            mapped = [raw[i].decode("latin-1").translate(BYTE_CHARACTERS) for i in rest]
            for i, ids in zip(rest, self.model.encode(mapped, num_threads=1) if rest else []):
                self[new[i]] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.__getitem__, pieces))


@functools.cache
def _piece_ids(path: str) -> PieceIds:
    return PieceIds(read_ranks(path))


@functools.cache
def _token_bytes(path: str) -> list[bytes]:
    return read_ranks(path)


def encode(df: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens`` of a text column.

    ``ranks`` is the path of the rank file, readable on every executor.
    """

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        coder = _piece_ids(ranks)
        return pa.array([coder.encode(value.as_py() or "") for value in texts], pa.binary())

    return df.withColumn("ids", ids_of(F.col(text))).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode(df: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded`` (bytes): the byte strings of packed ``ids``, concatenated. Null ids give no bytes."""

    @F.arrow_udf("binary")
    def bytes_of(packed: pa.Array) -> pa.Array:
        lookup = _token_bytes(ranks).__getitem__
        return pa.array([b"".join(map(lookup, memoryview(value.as_py() or b"").cast("I"))) for value in packed], pa.binary())

    return df.withColumn("decoded", bytes_of(F.col(ids)))


def token_digests(spark: SparkSession, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the token count and digests of ids and decoded bytes."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    return decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )

"""Byte-level BPE through a sentencepiece model that is written directly from a rank file.

Every byte of a token is mapped to one character, every token becomes a piece
whose score is its negative rank, and normalisation is the identity. Merging by
best score is then the same as merging by lowest rank. Texts are split into
pre-tokens first, as merges never cross them; decoding maps ids back to bytes.
Both work on a few rows at a time, so a task's memory hardly depends on how many
rows Spark hands over at once.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from harborlens.llm.storage import documents
from harborlens.llm.tokenizer_files import SPLIT, tokenizer_file

# Pre-tokens whose ids a Python worker remembers, and the most characters of such a pre-token.
CACHE, LONGEST = 1 << 18, 64
# Rows are encoded or decoded together until their texts have so many bytes, or their ids so many places.
TOGETHER = 1 << 20
_FIRST = 0x100
_CHARACTERS = {b: _FIRST + b for b in range(256)}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and rank of each line of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def _mapped(token: bytes) -> str:
    """One character for each byte."""
    return token.decode("latin-1").translate(_CHARACTERS)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model with one piece per token in rank order, and an unused unknown piece at the end."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    def message(field: int, body: bytes) -> bytes:
        return varint(field << 3 | 2) + varint(len(body)) + body

    def piece(text: str, score: float, kind: int) -> bytes:
        return message(1, message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + b"\x18" + varint(kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_mapped(token), -rank, normal) for token, rank in sorted(ranks.items(), key=lambda x: x[1])]
    pieces.append(piece("<unk>", 0, unknown))
    trainer = b"\x18" + varint(bpe) + b"\x20" + varint(len(pieces))
    # No prefix blank, extra blanks kept, blanks not escaped.
    normalizer = message(1, b"identity") + b"\x18\x00\x20\x00\x28\x00"
    return b"".join(pieces) + message(2, trainer) + message(3, normalizer)


class Encoder:
    def __init__(self, ranks_file: bytes, pattern: str):
        ranks = read_ranks(ranks_file)
        self._rank = np.array(sorted(ranks.values()), np.int32)
        self._model = SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        return [np.frombuffer(self._encode(text or ""), np.int32) for text in texts]

    def _encode(self, text: str) -> bytes:
        parts = self._split(text)
        known = self._known
        new = [p for p in set(parts) if p not in known]
        if new:
            if len(known) > CACHE:
                known.clear()
                new = list(set(parts))
            pieces = self._model.encode([_mapped(p.encode()) for p in new], num_threads=1)
            known.update(zip(new, (self._rank[p].tobytes() for p in pieces), strict=True))
        ids = b"".join(map(known.__getitem__, parts))
        for part in new:
            if len(part) > LONGEST:
                del known[part]
        return ids


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes, pattern: str) -> Encoder:
    """Kept between the tasks of a Python worker, with its known pre-tokens."""
    return Encoder(ranks_file, pattern)


@lru_cache(maxsize=1)
def _tokens(ranks_file: bytes) -> pa.BinaryArray:
    """The bytes of each token at the place of its rank; null where no token has the rank."""
    tokens = {rank: token for token, rank in read_ranks(ranks_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def few_rows(batch: pa.RecordBatch, sizes: pa.Array, together: int | None = None) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of whole rows, each of at most ``together`` (``TOGETHER``) in size besides its first row. Null sizes are 0."""
    group = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64) // (together or TOGETHER)
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def _decoded(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.Array:
    """The tokens of each row put together."""
    pieces = tokens.take(ids.flatten())
    if pieces.null_count:
        raise ValueError("an id has no token in the rank file")
    ends = np.cumsum(np.r_[0, pc.fill_null(pc.list_value_length(ids), 0).to_numpy()], dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces), b"")


def encode(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT) -> DataFrame:
    """``(doc_id, ids array<int>)`` for every row of ``docs(doc_id, text)``.

    Null and empty texts have no ids. Special tokens are not recognised: their
    strings are ordinary text. Repeated rows are encoded each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file, pattern)
        for batch in batches:
            for rows in few_rows(batch, pc.binary_length(batch.column("text"))):
                ids = encoder.ids(rows.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = pa.array(np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """``(doc_id, ids, decoded binary)``: the bytes that the ids stand for; null ids decode to no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks_file)
        for batch in batches:
            for rows in few_rows(batch, pc.list_value_length(batch.column("ids"))):
                ids = rows.column("ids")
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids, _decoded(ids, tokens)], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encoding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document its number of tokens, and digests of its ids and of the text decoded from them."""
    ranks_file = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return decode(encode(documents(spark, folder), ranks_file), ranks_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

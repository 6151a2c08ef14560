"""Packing of documents into fixed windows, in order, with the best cuts.

Each document becomes its token ids and an end id. A dynamic programme over all
places where a window may end picks the cuts with the least total of padding and
penalties: a cut between documents is free, one between sentences costs a few
tokens of padding, one inside a sentence more. As padding is linear in the place
of the cut, the best earlier cut within reach is the front of a monotone queue,
so the programme takes linear time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.llm.storage import documents
from harborlens.llm.tokenizer_files import ByteLevelTokenizer, byte_level_tokenizer, tokenizer_file

WINDOW = 2048
END = 1
# Penalties in tokens of padding.
SENTENCE_CUT = 4
INNER_CUT = 24
# A window may end inside a sentence at every so many tokens.
INNER_STEP = 32
# Documents are packed together until they have so many tokens.
TOGETHER = 1 << 20
SCHEMA = "sequence_id long, offset long, doc_id long, start long, doc_tokens long, ids binary"


def best_cuts(ends: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Ends of windows over ``0..ends[-1]``: the choice from ``ends`` with the least padding plus penalties.

    ``ends`` rises in steps of at most ``window``; its last value always ends a window.
    """
    # cost[j] = min over i with ends[j] - ends[i] <= window of cost[i] + window - (ends[j] - ends[i]) + penalty[j]
    queue: deque[tuple[int, int, int]] = deque([(0, 0, -1)])  # (cost + place, place, index), both rising
    before = []
    for j, (end, penalty) in enumerate(zip(ends.tolist(), penalties.tolist(), strict=True)):
        while queue[0][1] < end - window:
            queue.popleft()
        least, _, i = queue[0]
        before.append(i)
        value = least + window + penalty
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, j))
    cuts, j = [], len(before) - 1
    while j >= 0:
        cuts.append(int(ends[j]))
        j = before[j]
    return cuts[::-1]


def _places(stream: np.ndarray, doc_ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, and what a cut there costs."""
    cost = np.full(len(stream) + 1, -1, np.int8)
    cost[INNER_STEP::INNER_STEP] = INNER_CUT
    cost[1:][closing[stream]] = SENTENCE_CUT
    cost[doc_ends] = 0
    ends = np.flatnonzero(cost >= 0)
    return ends, cost[ends]


def _closing_ids(tokenizer: ByteLevelTokenizer) -> np.ndarray:
    """For each id whether a sentence can end with it."""
    closing = np.zeros(tokenizer.size, bool)
    closing[[i for token, i in tokenizer.ranks.items() if token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True
    return closing


def _packed(held: list[tuple[int | None, np.ndarray]], first: int, closing: np.ndarray, window: int) -> pa.RecordBatch:
    """Pieces of some documents, in sequences numbered from ``first``."""
    stream = np.concatenate([ids for _, ids in held])
    doc_ends = np.cumsum([len(ids) for _, ids in held])
    ends, penalties = _places(stream, doc_ends, closing)
    window_ends = np.array(best_cuts(ends, penalties, window))
    piece_ends = np.union1d(window_ends, doc_ends)
    starts = np.r_[0, piece_ends[:-1]]
    doc = np.searchsorted(doc_ends, starts, side="right")
    sequence = np.searchsorted(window_ends, starts, side="right")
    lengths = np.diff(doc_ends, prepend=0)
    raw = stream.astype("<u4").tobytes()
    return pa.RecordBatch.from_pydict(
        {
            "sequence_id": first + sequence,
            "offset": starts - np.r_[0, window_ends][sequence],
            "doc_id": pa.array([held[d][0] for d in doc.tolist()], pa.int64()),
            "start": starts - (doc_ends - lengths)[doc],
            "doc_tokens": lengths[doc],
            "ids": pa.array([raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), piece_ends.tolist(), strict=True)], pa.binary()),
        }
    )


def pack(docs: DataFrame, tokenizer: bytes, window: int = WINDOW, end_id: int = END) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``window`` tokens.

    Columns: ``sequence_id``, ``offset`` in it, ``doc_id``, ``start`` (tokens of the
    document before the piece), ``doc_tokens`` (with the end id) and ``ids``
    (little-endian unsigned 32-bit). Every token is in exactly one piece. Rows keep
    the order of the table's files. Null and empty texts are one end id. Repeated
    rows are packed each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_tokenizer(tokenizer)
        closing = _closing_ids(encoder)
        sequence = TaskContext.get().partitionId() << 40
        held, total = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encoder.ids(text.as_py()), np.uint32(end_id))
                held.append((doc_id, ids))
                total += len(ids)
                if total >= TOGETHER:
                    out = _packed(held, sequence, closing, window)
                    yield out
                    sequence, held, total = out.column("sequence_id")[-1].as_py() + 1, [], 0
        if held:
            yield _packed(held, sequence, closing, window)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document of a folder went, with a checksum of its ids."""
    pieces = pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select(
        "doc_id",
        "start",
        F.expr("CAST(octet_length(ids) / 4 AS LONG)").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

"""Token ids in files of checked, length-delimited records, with an offset index.

A record holds one document:

    length of the body, unsigned 64-bit | masked checksum of these 8 bytes
    body: doc_id, signed 64-bit, then the ids | masked checksum of the body

All numbers are little-endian. Ids take 16 bits where the vocabulary allows it,
else 32. A checksum is the CRC-32 ``c``, stored as ``rotate_right(c, 15) +
0xa282ead8``, so that checksums of data that holds checksums stay sound.

The index is a Parquet table with one row per record. A task that is repeated
writes a new file, and the index only names files of tasks that succeeded, so
files left by lost executors are never read.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborlens.llm.storage import documents, stored
from harborlens.llm.tokenizer_files import byte_level_tokenizer, tokenizer_file
from harborlens.session import work_dir

END = 2
# A reader fetches neighbouring records together, up to about so many bytes.
READ = 8 << 20
INDEX = "file string, part int, offset long, length long, width int, doc_id long, n_tokens long, before long"
_INDEX_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("part", pa.int32()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("width", pa.int32()),
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("before", pa.int64()),
    ]
)
_LENGTH, _CHECKSUM = struct.Struct("<Q"), struct.Struct("<I")
# Stands for a null doc_id in a record.
_NO_ID = -(1 << 63)


def masked_checksum(data: bytes) -> int:
    c = zlib.crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    length = _LENGTH.pack(len(body))
    return b"".join((length, _CHECKSUM.pack(masked_checksum(length)), body, _CHECKSUM.pack(masked_checksum(body))))


def unframe(record: bytes) -> bytes:
    """The body of a record; raises ValueError where length or checksums don't fit."""
    body = record[12:-4]
    sound = (
        len(record) >= 16
        and _LENGTH.unpack_from(record)[0] == len(body)
        and _CHECKSUM.unpack_from(record, 8)[0] == masked_checksum(record[:8])
        and _CHECKSUM.unpack_from(record, len(record) - 4)[0] == masked_checksum(body)
    )
    if not sound:
        raise ValueError("damaged record")
    return body


def _opened(uri: str) -> tuple[FileSystem, str]:
    """File system and path; Spark's names for object stores are known by shorter ones here."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def write_records(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = END) -> DataFrame:
    """Write ``docs(doc_id, text)`` to record files in ``folder`` in ascending ``doc_id`` order; returns the index.

    The index has ``file``, ``part`` (files in order), ``offset`` and ``length`` of the
    record, ``width`` of an id in bytes, ``doc_id``, ``n_tokens`` (with the end id) and
    ``before`` (ids before the record in its file). Null and empty texts are one end
    id; rows with a null ``doc_id`` come first; repeated rows are written each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_tokenizer(tokenizer)
        width = 2 if max(encoder.size - 1, end_id) < 1 << 16 else 4
        part = TaskContext.get().partitionId()
        name = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.rec"
        system, path = _opened(name)
        system.create_dir(path.rpartition("/")[0])
        offset = before = 0
        with system.open_output_stream(path) as out:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    ids = np.append(encoder.ids(text.as_py()), np.uint32(end_id))
                    record = frame(struct.pack("<q", _NO_ID if doc_id is None else doc_id) + ids.astype(f"<u{width}").tobytes())
                    out.write(record)
                    entry = (name, part, offset, len(record), width, doc_id, len(ids), before)
                    rows.append(dict(zip(_INDEX_SCHEMA.names, entry, strict=True)))
                    offset, before = offset + len(record), before + len(ids)
                yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(run, INDEX), "record-index")


def read_records(index: DataFrame) -> DataFrame:
    """``(doc_id, ids, part, before)`` of the records that ``index`` names, in its order.

    ``doc_id`` and ``ids`` (little-endian unsigned 32-bit) come from the files. A
    record whose length or checksums don't fit fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            while rows:
                near = _neighbours(rows)
                system, path = _opened(near[0]["file"])
                with system.open_input_file(path) as f:
                    data = f.read_at(near[-1]["offset"] + near[-1]["length"] - near[0]["offset"], near[0]["offset"])
                first = near[0]["offset"]
                bodies = [unframe(data[r["offset"] - first : r["offset"] - first + r["length"]]) for r in near]
                found = [struct.unpack_from("<q", body)[0] for body in bodies]
                ids = [np.frombuffer(b, f"<u{r['width']}", offset=8).astype("<u4").tobytes() for r, b in zip(near, bodies, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([None if i == _NO_ID else i for i in found], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                        "part": pa.array([r["part"] for r in near], pa.int32()),
                        "before": pa.array([r["before"] for r in near], pa.int64()),
                    }
                )
                rows = rows[len(near) :]

    return index.select("file", "part", "offset", "length", "width", "before").mapInArrow(run, "doc_id long, ids binary, part int, before long")


def _neighbours(rows: list[dict]) -> list[dict]:
    """The longest start of ``rows`` that lies together in one file, up to READ bytes."""
    n, end = 1, rows[0]["offset"] + rows[0]["length"]
    while n < len(rows) and rows[n]["file"] == rows[0]["file"] and rows[n]["offset"] == end and end - rows[0]["offset"] < READ:
        end += rows[n]["length"]
        n += 1
    return rows[:n]


def stored_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents of a folder as records, read the files back, and tell where each document's ids start."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    index = write_records(documents(spark, folder), work_dir(spark, "llm", "records", fresh=True), tokenizer)
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    firsts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    # Spread by file, so that a task reads whole stretches.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = read_records(index.repartition(parts, "part").sortWithinPartitions("part", "offset"))
    length = F.expr("CAST(octet_length(ids) / 4 AS LONG)")
    digests = records.select("doc_id", "part", "before", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    starts = digests.join(F.broadcast(firsts), "part")
    return starts.select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")

"""A stored index of known texts, which new documents are checked against.

An extendible-hash index on shared files:

* An *entry* holds the key, the digest and the document of one text. Texts with equal
  keys are told apart by their digests, so known texts are never read again.
* The *directory* maps the leading bits of a key to a bucket. A bucket with more
  entries than its capacity is split by further bits; only such buckets are rewritten.
* Each call of ``add`` writes new files and then one new version of the directory. A
  call that stops halfway leaves the index as it was.

A bucket's number is its leading bits after a one: 1 is the bucket of all keys, 2 and 3
are its halves. Only DataFrame functions are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.llm.exact_dedup import normalized
from harborlens.llm.skew import join_groups
from harborlens.llm.storage import stored
from harborlens.sources.warehouse import path_exists

# Entries in a bucket, at most: some 50 MB. The directory has a few rows for each bucket.
CAPACITY = 1 << 20
# Files of a bucket from which on they are merged.
PARTS = 16

_ENTRIES = "key long, digest binary, doc_id long, part string, bucket long"
_DIRECTORY = "bucket long, part string, entries long, version int"


def _depth(bucket: str = "bucket") -> Column:
    """How many leading bits the keys of a bucket share."""
    return F.length(F.bin(bucket)) - 1


def _bits(skip: Column, n: int) -> Column:
    """The ``n`` bits of ``key`` after the first ``skip``."""
    return F.call_function("shiftrightunsigned", F.call_function("shiftleft", F.col("key"), skip), F.lit(64 - n))


def split(rows: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """``rows(bucket, key, ...)`` in buckets of at most ``capacity`` rows, and all buckets ``(bucket)`` that replace the old ones.

    Buckets without rows are among them, so that every key still has its bucket.
    """
    fullest = rows.groupBy("bucket").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    # Hashes spread evenly, so buckets rarely go more than a few bits beyond the mean.
    bits = (fullest // capacity).bit_length() + 3
    rows = rows.withColumn("slot", _bits(_depth(), bits))
    sizes = rows.groupBy("bucket", "slot").agg(F.count("*").alias("n"))
    slots = rows.select("bucket").distinct().withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit((1 << bits) - 1)).cast("array<long>")))
    slots = slots.join(sizes, ["bucket", "slot"], "left").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    slots = slots.withColumn("part_of", F.expr(f"shiftleft(bucket, level) + shiftright(slot, {bits} - level)"))
    full = slots.groupBy("part_of").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    fits = slots.drop("n").join(full, "part_of").where((F.col("n") <= capacity) | (F.col("level") == bits))
    # Of the buckets that fit, the one with the fewest bits has the smallest number.
    chosen = stored(fits.groupBy("bucket", "slot").agg(F.min("part_of").alias("into")), "bucket-splits")
    rows = rows.join(F.broadcast(chosen), ["bucket", "slot"]).drop("bucket", "slot").withColumnRenamed("into", "bucket")
    return rows, chosen.select(F.col("into").alias("bucket")).distinct()


class TextIndex:
    """The index under ``root``. One call of ``add`` may run at a time; readers may come at any time."""

    def __init__(self, spark: SparkSession, root: str, capacity: int = CAPACITY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.capacity = capacity

    def directory(self) -> tuple[int, DataFrame]:
        """The current version, and its ``(bucket, part, entries)``: one row per bucket and folder of entries."""
        path = f"{self.root}/directory"
        if path_exists(self.spark, path):
            versions = self.spark.read.schema(_DIRECTORY).parquet(path)
            last = versions.agg(F.max("version")).first()[0]
            if last is not None:
                return last, versions.where(F.col("version") == last).drop("version")
        return 0, self.spark.range(1).selectExpr("1L AS bucket", "CAST(NULL AS string) AS part", "0L AS entries")

    def entries(self, directory: DataFrame) -> DataFrame:
        """``(bucket, key, digest, doc_id)`` of the buckets in ``directory``; Spark skips the folders of all others."""
        path = f"{self.root}/entries"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _ENTRIES).drop("part")
        rows = self.spark.read.schema(_ENTRIES).parquet(path)
        return rows.join(F.broadcast(directory.select("part", "bucket")), ["part", "bucket"]).drop("part")

    def _texts(self, docs: DataFrame) -> DataFrame:
        text = normalized(F.col("text"))
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), F.unhex(F.sha2(text, 256)).alias("digest"))
        return stored(rows, "new-texts")

    def _looked_up(self, texts: DataFrame, directory: DataFrame) -> DataFrame:
        """One row per text: its bucket, its largest new ``doc_id``, its number of rows ``n``, and whether it is ``known``, from ``known_id``."""
        bits = directory.agg(F.max(_depth())).first()[0]
        # At most 2 ** bits rows: a few for each bucket.
        slots = directory.select("bucket", (F.lit(bits) - _depth()).alias("free")).distinct()
        first = F.expr(f"shiftleft(bucket, free) - {1 << bits}")
        slots = slots.select("bucket", F.explode(F.sequence(first, first + F.expr("shiftleft(1L, free) - 1"))).alias("slot"))
        groups = texts.groupBy("key", "digest").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("n"))
        groups = groups.withColumn("slot", _bits(F.lit(0), bits) if bits else F.lit(0).cast("long"))
        groups = stored(groups.join(F.broadcast(slots), "slot").drop("slot"), "new-text-groups")
        touched = directory.join(F.broadcast(groups.select("bucket").distinct()), "bucket", "left_semi")
        known = self.entries(touched).withColumnRenamed("doc_id", "known_id").withColumn("known", F.lit(True))
        found = groups.join(known, ["bucket", "key", "digest"], "left")
        return stored(found.withColumn("known", F.coalesce("known", F.lit(False))), "known-texts")

    def find(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, known, known_id)`` for every row of ``docs(doc_id, text)``.

        ``known`` tells whether the index holds an equal text, A-Z case aside, and
        ``known_id`` from which document. Null texts count as empty. Other columns are ignored.
        """
        texts = self._texts(docs)
        groups = self._looked_up(texts, self.directory()[1]).select("key", "digest", "n", "known", "known_id")
        return join_groups(texts, groups, ["key", "digest"], "n", texts.count()).select("doc_id", "known", "known_id")

    def add(self, docs: DataFrame) -> None:
        """Store the texts of ``docs(doc_id, text)`` that the index lacks, each with its largest ``doc_id``.

        Texts that it holds keep their document, so a repeated call changes nothing.
        """
        version, directory = self.directory()
        new = self._looked_up(self._texts(docs), directory).where("NOT known").select("bucket", "key", "digest", "doc_id")
        if new.isEmpty():
            return
        sizes = directory.groupBy("bucket").agg(F.sum("entries").alias("entries"), F.count("part").alias("parts"))
        sizes = sizes.join(new.groupBy("bucket").agg(F.count("*").alias("added")), "bucket")
        rewritten = sizes.where((F.col("entries") + F.col("added") > self.capacity) | (F.col("parts") >= PARTS))
        rewritten = F.broadcast(stored(rewritten.select("bucket"), "full-buckets"))

        old = self.entries(directory.join(rewritten, "bucket", "left_semi"))
        moved, buckets = split(new.join(rewritten, "bucket", "left_semi").unionByName(old), self.capacity)
        part = f"part-{uuid.uuid4().hex}"
        rows = new.join(rewritten, "bucket", "left_anti").unionByName(moved).withColumn("part", F.lit(part))
        rows.repartition("bucket").sortWithinPartitions("bucket", "key").write.mode("append").partitionBy("part", "bucket").parquet(f"{self.root}/entries")

        written = self.spark.read.schema(_ENTRIES).parquet(f"{self.root}/entries").where(F.col("part") == part)
        written = written.groupBy("bucket", "part").agg(F.count("*").alias("entries"))
        empty = buckets.join(written, "bucket", "left_anti").selectExpr("bucket", "CAST(NULL AS string) AS part", "0L AS entries")
        current = directory.join(rewritten, "bucket", "left_anti").unionByName(written).unionByName(empty)
        # A single file: the new version appears whole or not at all.
        current.coalesce(1).write.mode("append").parquet(f"{self.root}/directory/version={version + 1}")

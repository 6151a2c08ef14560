"""Exact duplicates through an extendible-hash index on shared files.

1. Every text gets a 64-bit key; ``entries`` (document, key, digest) are stored.
2. The *directory* maps the leading bits of a key to a bucket. A bucket with more
   distinct keys than its capacity is split by one more bit, which doubles the
   directory, until all fit.
3. The task that owns a bucket, so a range of keys, gathers the texts of the bucket
   and chains those with equal keys. It compares the texts themselves, so a clash
   of keys never merges different texts. Keys with very many rows are spread over
   *lanes*, whose results are merged once each text is a single row.
4. Each document looks up the chain entry of its text; entries of texts with very
   many copies are sent to the documents instead.

Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.llm.rows import keep_rows, row_key
from harborlens.llm.skew import SHARE, join_groups
from harborlens.llm.storage import documents, stored

# Distinct keys in a bucket, at least. Larger tables get larger buckets, so that
# the directory, which every task receives, has at most 2 ** DIRECTORY slots.
CAPACITY = 4096
DIRECTORY = 20


def normalized(text: Column) -> Column:
    """The text with A-Z as a-z, every other character unchanged; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """``(slot, bucket)`` for the leading bits of ``keys(key)``, and how many bits a slot has.

    A bucket is the shortest run of leading bits that at most ``capacity`` keys share.
    """
    n = keys.count()
    # Hashes spread evenly, so buckets rarely go more than a few bits beyond the mean.
    bits = (n // capacity).bit_length() + 3
    slots = keys.groupBy(slot_of("key", bits).alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
    full = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("keys"))
    fits = levels.join(full, ["depth", "prefix"]).where(F.expr(f"keys <= {capacity} OR depth = {bits}"))
    depth = fits.groupBy("slot").agg(F.min("depth").alias("depth"))
    return depth.select("slot", F.expr(f"shiftleft(1L, depth) + shiftright(slot, {bits} - depth)").alias("bucket")), bits


def slot_of(key: str, bits: int) -> Column:
    return F.expr(f"shiftrightunsigned({key}, {64 - bits})")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs(doc_id, text)``.

    Texts are equal when they are the same after lower-casing A-Z; null counts as
    empty. ``keep_id`` is the largest ``doc_id`` with an equal text, ``text_sha256`` the
    digest of the lower-cased text. Rows that repeat both ``doc_id`` and text count in
    ``group_size`` and are all marked alike. A row with a null ``doc_id`` is kept only
    if no equal text has an id. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalized(F.col("text")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    entries = stored(texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-keys")

    counts = stored(entries.groupBy("key").agg(F.count("*").alias("n")), "key-counts")
    rows, keys = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    slots, bits = directory(counts, max(CAPACITY, (keys >> (DIRECTORY - 4)) + 1))
    # A key with more rows than this is spread over lanes: fewer than 1 / SHARE keys.
    often = max(CAPACITY, int(rows * SHARE))
    hot = counts.where(F.col("n") > often).select("key", F.ceil(F.col("n") / often).cast("int").alias("lanes"))

    placed = texts.withColumn("slot", slot_of("key", bits)).join(F.broadcast(slots), "slot").join(F.broadcast(hot), "key", "left")
    lane = F.pmod(F.xxhash64("doc_id"), F.coalesce("lanes", F.lit(1))).alias("lane")
    owned = placed.select("bucket", lane, "key", "text", "doc_id").repartition("bucket", "lane")
    chain = owned.groupBy("bucket", "lane", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    chain = chain.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "n")
    chain = chain.groupBy("key", "text_sha256").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    chain = stored(chain, "text-chains")

    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    found = join_groups(entries, chain, ["key", "text_sha256"], "group_size", rows)
    return found.select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents of a folder, and which document of each stays."""
    return exact_duplicates(documents(spark, folder))


def keep_last_of_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per text: the one with the largest ``doc_id``.

    A row with a null ``doc_id`` stays only if no equal text has an id. Of rows that
    repeat both id and text one stays.
    """
    rows = exact_duplicates(docs).where("group_size > 1").select(row_key(F.col("text_sha256")).alias("row_key"), "kept")
    marks = rows.groupBy("row_key").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("n > 1 OR NOT kept")
    return keep_rows(docs, row_key(F.sha2(normalized(F.col("text")), 256)), marks)

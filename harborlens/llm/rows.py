"""Removal of single rows from a table whose document ids may be null or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlens.llm.storage import stored


def row_key(text: Column) -> Column:
    """A 64-bit hash of ``doc_id`` and ``text``: small beside the text, and never null."""
    return F.xxhash64(F.col("doc_id").cast("long"), text)


def keep_rows(docs: DataFrame, key: Column, marks: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``marks(row_key, kept)`` marks as not kept.

    ``marks`` has one row per key. Of the rows that share a key marked as kept one
    stays; rows without a mark all stay.
    """
    marks = stored(marks.select(F.col("row_key").alias("_row_key"), "kept"), "marks")
    keyed = docs.withColumn("_row_key", key)
    rest = keyed.join(marks.select("_row_key"), "_row_key", "left_anti")
    repeated = marks.where("kept").select("_row_key")
    if not repeated.isEmpty():
        # The first row of each key is taken before the shuffle too, so no task gathers a key's rows.
        rest = rest.unionByName(keyed.join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"]))
    return rest.select(*docs.columns)

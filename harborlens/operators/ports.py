"""The port dimension: names mentioned by complete feed lines, keyed by first mention."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from harborlens.operators.keys import number_rows, range_bucket


def port_mentions(complete: DataFrame) -> DataFrame:
    """Two rows per complete line, ``(seq, role, port_name)``: its origin, then its destination.

    One scan of the feed; names are exactly as received.
    """
    return complete.select(
        "seq",
        F.inline(
            F.array(
                F.struct(F.lit("origin").alias("role"), F.col("Origin_Port").alias("port_name")),
                F.struct(F.lit("destination").alias("role"), F.col("Destination_Port").alias("port_name")),
            )
        ),
    )


def distinct_ports(mentions: DataFrame) -> DataFrame:
    """Distinct names, compared as exact text (case, spaces and Unicode form matter)."""
    return mentions.select("port_name").distinct()


def first_mentions(complete: DataFrame) -> DataFrame:
    """Per distinct name, its first mention: all origin mentions (by seq) come before destinations.

    ``(role_rank, seq)`` is unique per name: line ``seq`` has one origin and
    one destination, and a self route's name is first met as the origin.
    """
    none = F.lit(None).cast("long")
    mentions = complete.select(
        F.inline(
            F.array(
                F.struct(F.col("Origin_Port").alias("port_name"), F.col("seq").alias("as_origin"), none.alias("as_destination")),
                F.struct(F.col("Destination_Port").alias("port_name"), none.alias("as_origin"), F.col("seq").alias("as_destination")),
            )
        )
    )
    # Two plain minima, unlike the minimum of a struct, are combined by hash and need no sort.
    firsts = mentions.groupBy("port_name").agg(F.min("as_origin").alias("as_origin"), F.min("as_destination").alias("as_destination"))
    return firsts.select(
        "port_name",
        F.when(F.col("as_origin").isNull(), 1).otherwise(0).alias("role_rank"),
        F.coalesce("as_origin", "as_destination").alias("seq"),
    )


def number_ports(firsts: DataFrame, start: Column | int = 0) -> DataFrame:
    """``port_id`` = start + 1..M in order of first mention."""
    bucket = F.struct(F.col("role_rank"), range_bucket("seq"))
    return number_rows(firsts, ["role_rank", "seq"], bucket, "port_id", start).select("port_id", "port_name")


def build_ports(complete: DataFrame) -> DataFrame:
    """One keyed row per distinct name of complete lines, numbered 1..M by first mention."""
    return number_ports(first_mentions(complete))


def upsert_ports(complete: DataFrame, ports: DataFrame) -> DataFrame:
    """Insert-or-ignore: existing ports unchanged, new names numbered after the largest id.

    New names are those of complete lines equal to no existing ``port_name``;
    they are numbered by first mention, origins before destinations.
    """
    existing = ports.select("port_id", "port_name")
    new = first_mentions(complete).join(existing.select("port_name"), "port_name", "left_anti")
    start = existing.agg(F.coalesce(F.max("port_id"), F.lit(0))).scalar()
    return existing.unionByName(number_ports(new, start))


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a port name: NFC form, outer white space removed, Unicode case folding."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())


def port_name_variants(complete: DataFrame) -> DataFrame:
    """Exact names whose comparison key is shared by another exact name, with their mention counts.

    The Python key function runs once per distinct name, after the mentions
    have been counted by Spark, so its cost does not grow with the feed. The
    names sharing a key are counted by a window over the key, so the keys are
    computed once and shuffled once; a key's window holds only the few
    spellings that fold to it.
    """
    names = port_mentions(complete).groupBy("port_name").agg(F.count(F.lit(1)).alias("mentions"))
    keyed = names.withColumn("name_key", name_key("port_name"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("name_key"))
    return (
        keyed.withColumn("_names", spellings)
        .filter(F.col("_names") >= 2)
        .select("port_name", "name_key", "mentions")
    )

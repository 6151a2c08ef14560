"""Reading the shipment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.functions.text import null_if_missing
from harborlens.operators.keys import number_by_content
from harborlens.schemas import FEED_FIELDS

# Metadata of a ``seq`` column made from the lines' content, which says nothing about their age.
BY_CONTENT = "numbered_by_content"


def normalize_feed(
    raw: DataFrame, seq: str | None = "seq", extra: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Keep the feed fields by name, as text, with missing-value tokens turned into null.

    Values are otherwise unchanged: no trimming, case and Unicode form kept.
    ``seq`` numbers the lines in landing order. Where the input has no such
    column, lines are numbered by their content; pass ``None`` where no numbers
    are needed. ``extra`` names
    further feed fields to keep, cleansed the same way (e.g. ``TEU``);
    ``keep`` names columns kept with their own type (e.g. ``received_at``).
    """
    fields = [null_if_missing(F.col(name).cast("string")).alias(name) for name in FEED_FIELDS + tuple(extra)]
    if seq and seq not in raw.columns:
        numbers = F.col("seq").alias("seq", metadata={BY_CONTENT: True})
        return number_by_content(raw.select(*fields, *keep)).select(numbers, *FEED_FIELDS, *extra, *keep)
    keys = [F.col(seq).cast("long").alias("seq")] if seq else []
    return raw.select(*keys, *fields, *keep)


def in_landing_order(feed: DataFrame) -> bool:
    """Whether ``seq`` came with the feed, so that later lines have larger numbers."""
    return "seq" in feed.columns and not feed.schema["seq"].metadata.get(BY_CONTENT, False)


def read_feed(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    seq: str | None = "seq",
    extra: tuple[str, ...] = (),
    multiline: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Read the feed at ``path`` (Parquet, or CSV with a header) and normalise it.

    A missing path raises at once, before any job runs. CSV fields are read as
    text by header name; doubled quotes escape a quote. A quoted field may
    span lines, so each file is one task: let a large feed come in several files. Only
    where no field does, ``multiline=False`` lets tasks share a file.
    """
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .option("multiLine", multiline)
            .csv(path)
        )
    else:
        raw = spark.read.format(fmt).load(path)
    return normalize_feed(raw, seq=seq, extra=extra, keep=keep)

"""Cleansing the feed: complete lines pass, incomplete lines are quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlens.functions.dates import instant_micros
from harborlens.functions.text import is_missing
from harborlens.schemas import FEED_FIELDS, REQUIRED_FIELDS

# Name of each required field in a quarantine reason, in reporting order.
REASONS = {"Origin_Port": "origin", "Destination_Port": "destination", "Date": "departure", "Predicted_ETA_Date": "arrival"}


def drop_incomplete(feed: DataFrame) -> DataFrame:
    """Lines whose origin, destination, departure and predicted arrival are all present.

    ``feed`` is a normalised feed (missing tokens already null). No trimming,
    de-duplication or date check: unparseable dates and unknown names stay.
    """
    present = [F.col(name).isNotNull() for name in REQUIRED_FIELDS]
    cond = present[0]
    for c in present[1:]:
        cond = cond & c
    return feed.filter(cond)


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """Every line that cleansing drops, all its fields kept as received, with ``reasons``.

    ``feed`` may be raw (tokens as typed) or normalised. ``reasons`` lists the
    missing required fields as ``origin``, ``destination``, ``departure``,
    ``arrival``, in that order.
    """
    reasons = F.array_compact(F.array(*[F.when(is_missing(field), F.lit(label)) for field, label in REASONS.items()]))
    return feed.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def feed_quality_profile(raw_feed: DataFrame) -> DataFrame:
    """Per feed field: all lines, lines with it missing, and for dates present-but-unparseable ones.

    One pass over the feed; ``raw_feed`` may hold the tokens as received.
    """
    flags = [is_missing(field).alias(f"_missing_{field}") for field in FEED_FIELDS]
    flags += [
        (~is_missing(field) & instant_micros(field).isNull()).alias(f"_bad_{field}")
        for field in ("Date", "Predicted_ETA_Date")
    ]
    aggs = [F.count(F.lit(1)).alias("lines")]
    aggs += [F.count(F.when(F.col(f"_missing_{field}"), 1)).alias(f"missing_{field}") for field in FEED_FIELDS]
    aggs += [
        F.count(F.when(F.col(f"_bad_{field}"), 1)).alias(f"unparseable_{field}") for field in ("Date", "Predicted_ETA_Date")
    ]
    profile = raw_feed.select(*flags).agg(*aggs)
    rows = [
        F.struct(
            F.lit(field).alias("field"),
            F.col("lines").alias("lines"),
            F.col(f"missing_{field}").alias("missing"),
            (F.col(f"unparseable_{field}") if field in ("Date", "Predicted_ETA_Date") else F.lit(None).cast("long")).alias(
                "unparseable"
            ),
        )
        for field in FEED_FIELDS
    ]
    return profile.select(F.inline(F.array(*rows)))


def duplicate_tracking_numbers(complete: DataFrame) -> DataFrame:
    """Tracking numbers on two or more complete lines, compared as exact text."""
    return (
        complete.filter(F.col("Shipment_ID").isNotNull())
        .groupBy(F.col("Shipment_ID").alias("tracking_number"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .filter(F.col("lines") >= 2)
    )

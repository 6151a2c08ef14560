"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
cut into buckets that follow the wanted order (for example ranges of ``seq``),
numbered inside each bucket, and shifted by the number of rows in all earlier
buckets. Only the per-bucket counts, one row per bucket, pass through a global
window. The keys depend only on the order, never on how the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a seq range numbered by one task: at most 2^18 rows per bucket.
BUCKET_BITS = 18


def range_bucket(key: Column | str, bits: int = BUCKET_BITS) -> Column:
    """Bucket of a long key: its range of ``2^bits`` consecutive values (order-preserving)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.shiftright(key.cast("long"), bits)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    bucket: Column,
    name: str,
    start: Column | int = 0,
    read_once: bool = False,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1..N following ``order_by``.

    ``order_by`` must be a total order of the rows and ``bucket`` must never
    decrease along it. Each bucket must fit one task; with unique keys and
    :func:`range_bucket` it holds at most ``2^BUCKET_BITS`` rows.

    The rows of the buckets are counted in a scan that needs only ``bucket``. Where
    that takes every column too, ``read_once`` counts them from the shuffled rows
    instead; with every column in ``order_by``, ``df`` is then read and shuffled once.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    bucketed = df.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    numbered = bucketed.withColumn("_within", F.row_number().over(within))
    if read_once:
        counts = numbered.groupBy("_bucket").agg(F.max("_within").alias("_rows"))
    else:
        counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_offset", "_within")
    )


def number_by_content(df: DataFrame, name: str = "seq", start: Column | int = 0) -> DataFrame:
    """Number rows that have no order of their own ``start + 1..N`` by a hash of their content.

    The same rows get the same numbers, however they are stored or split.
    """
    digest = F.xxhash64(*df.columns)
    return number_rows(df, [digest, *df.columns], F.shiftright(digest, 48), name, start, read_once=True)


def assign_ids(df: DataFrame, name: str = "shipment_id", order_by: str = "seq", start: Column | int = 0) -> DataFrame:
    """Dense ids ``start + 1..N`` in the order of a unique long column (by default ``seq``)."""
    return number_rows(df, [order_by], range_bucket(order_by), name, start)

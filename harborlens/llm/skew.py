"""Joins whose keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with more than this share of all rows are sent to the rows instead: fewer than 1 / SHARE.
SHARE = 1 / 1024


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and its number of rows in column ``size``.

    ``total`` is the number of ``rows``. The rows of large groups stay where they are, so
    no task gathers them; as large groups are few by definition, their table is
    small at any scale. Both tables are read twice and should be stored. Rows with a
    null key join nothing.
    """
    large = F.col(size) > total * SHARE
    few = F.broadcast(groups.where(large))
    rest = rows.join(few.select(*on), on, "left_anti").join(groups.where(~large), on)
    return rows.join(few, on).unionByName(rest)

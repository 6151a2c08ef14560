"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborlens.llm.storage import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(id, component_id)`` for every id that occurs in ``links``; the component is its smallest id.

    Each step replaces the links of an id by links to the smallest id near it.
    Only minima are aggregated (combined map-side), so an id with very many
    links never gathers them in one task. Null ends are ignored; an empty table
    gives an empty result. Each step is stored, so lineage stays short.
    """
    edges = links.select(F.col(left).alias("u"), F.col(right).alias("v"))
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "links")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        near = both.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
        near = near.select("k", F.least("k", "m").alias("m"))
        large = both.join(near, both.u == near.k).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        low = large.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
        small = large.join(low, large.u == low.k).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u <> v").distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    leaves = edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component_id"))
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return leaves.union(roots)


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them: equal when a step changed nothing."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]

"""Near-duplicate vectors, from products of int8 tiles with exact error bounds.

1. Equal vectors become one *node* with a count.
2. Nodes are dealt into tiles, and every pair of tiles is a unit of work.
3. In a unit, each vector ``u`` of length 1 is rounded to ``s * q`` with int8 ``q``;
   its error ``e = |u - s * q|`` is measured. A cosine then differs from the product
   of the rounded vectors by at most ``e1 + e2 + e1 * e2``. Only pairs that could
   reach the threshold within that bound are computed in full precision.
4. A unit returns, per node, how many vectors it links to and the smallest node it
   is connected with, never single pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.llm.components import connected_components
from harborlens.llm.skew import join_groups
from harborlens.llm.storage import stored

THRESHOLD = 0.95
TILE = 8192
# Rows of a tile multiplied at once, and pairs computed in full precision at once.
ROWS, PAIRS = 512, 1 << 16
# float32 holds sums of int8 products exactly up to this many components.
EXACT = (1 << 24) // 127**2


class Tile:
    """Vectors of one tile with their rounded form."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        unit = vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(1) / 127
        rounded = np.rint(unit / self.scale[:, None])
        self.error = np.sqrt(((unit - rounded * self.scale[:, None]) ** 2).sum(1)) + 1e-9
        self.int8 = rounded.astype(np.int8)


def similar_pairs(a: Tile, b: Tile, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and of ``b`` whose cosine is at least ``threshold``."""
    kind = np.float32 if a.int8.shape[1] <= EXACT else np.float64
    right = b.int8.T.astype(kind)
    most_error, most_scale = b.error.max(), b.scale.max()
    for first in range(0, len(a.int8), ROWS):
        rows = slice(first, first + ROWS)
        product = a.int8[rows].astype(kind) @ right
        # The least product with which a row could reach the threshold with any vector of the other tile.
        least = (threshold - a.error[rows] - most_error * (1 + a.error[rows])) / (a.scale[rows] * most_scale)
        i, j = np.nonzero(product >= np.floor(least)[:, None].astype(kind))
        near = product[i, j] * a.scale[rows][i] * b.scale[j]
        i += first
        possible = near + a.error[i] + b.error[j] + a.error[i] * b.error[j] >= threshold
        i, j = i[possible], j[possible]
        for k in range(0, len(i), PAIRS):
            x, y = i[k : k + PAIRS], j[k : k + PAIRS]
            cosine = np.einsum("ij,ij->i", a.vectors[x], b.vectors[y]) / (a.norms[x] * b.norms[y])
            linked = cosine >= threshold
            yield x[linked], y[linked]


def _unit_links(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def links(unit: pd.DataFrame) -> pd.DataFrame:
        """Per node of two tiles, or of one with itself, its linked vectors and the smallest node connected with it."""
        unit = unit.sort_values("node", ignore_index=True)
        node, copies, tile = (unit[c].to_numpy() for c in ("node", "copies", "tile"))
        itself = unit["tile"].iloc[0] == unit["other"].iloc[0]
        sides = [np.flatnonzero(tile == t) for t in np.unique(tile)]
        count, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
        if itself or len(sides) == 2:
            tiles = [Tile(np.stack(unit["vector"].iloc[rows])) for rows in sides]
            for x, y in similar_pairs(tiles[0], tiles[-1], threshold):
                if itself:
                    x, y = x[x < y], y[x < y]
                i, j = sides[0][x], sides[-1][y]
                np.add.at(count, i, copies[j])
                np.add.at(count, j, copies[i])
                root = _merge(root, i, j)
        some = count > 0
        return pd.DataFrame({"node": node[some], "links": count[some], "root": node[root[some]]})

    return links


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row connected with each row, once the links ``i``-``j`` are added."""
    while len(i):
        low = np.minimum(root[i], root[j])
        root = root.copy()
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    return root


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors link when the cosine of their components, in double precision, is at
    least ``threshold``. ``n_links`` counts other rows linked directly, ``component_id`` is
    the smallest ``vec_id`` reachable, ``kept`` tells that it is the row's own. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do rows with a null ``vec_id`` or vectors of different lengths. Rows
    that repeat a vector count as others, even under one id; different vectors with
    the same smallest id count as one. Other columns are ignored.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    nodes = rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes, "vectors")

    tiles = -(-nodes.count() // TILE)
    tile = F.pmod(F.xxhash64("node"), F.lit(max(1, tiles))).alias("tile")
    placed = nodes.select("node", "copies", "vector", F.size("vector").alias("dimension"), tile)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(1, tiles) - 1)).cast("array<long>")))
    unit = [F.col("dimension"), F.least("tile", "other"), F.greatest("tile", "other")]
    found = placed.groupBy(*unit).applyInPandas(_unit_links(threshold), "node long, links long, root long")
    found = stored(found, "vector-links")

    groups = connected_components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node", "left").join(groups, F.col("node") == F.col("id"), "left").select(
        "vector",
        "copies",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    total = nodes.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    linked = join_groups(rows.where("usable"), stored(known, "vector-groups"), ["vector"], "copies", total)
    linked = linked.select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all embeddings of a folder."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))

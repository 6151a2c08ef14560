"""Join of documents whose word shingles are alike, through signature trees.

1. Every text becomes its set of five-word shingles; equal sets are one *node*.
2. Two sets with Jaccard similarity of at least 0.75 share shingles near the
   start of any common ordering of all shingles. Each node posts only that
   start of its set. Shingles seen often come last in the ordering, so passages
   that many documents share seldom bring documents together.
3. Nodes of like size that post the same shingle meet in the *cell* of the
   smallest of them. Large cells are cut into blocks, and every pair of blocks
   is a unit of work of bounded size.
4. Each unit builds a signature tree (``signature_tree``) and finds all exact links
   between its nodes. Nodes that meet several times are compared in one unit only. The
   unit returns how many links each node has, and enough pairs to connect the linked nodes.
5. Connected components of those pairs are the groups of near-duplicates.

Counting links takes every pair of a group. Where only the groups are wanted
(``near_duplicate_classes``), all blocks of a cell first meet its first block. That
connects most near copies, and only nodes still apart meet afterwards, so the work
grows in proportion to a group.

No step drops or caps candidates: the ordering and the cells only decide where
two similar documents meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborlens.llm.components import connected_components
from harborlens.llm.rows import keep_rows, row_key
from harborlens.llm.shingles import set_key, shingle_set
from harborlens.llm.signature_tree import first_connected, linked_pairs
from harborlens.llm.skew import join_groups
from harborlens.llm.storage import documents, stored

PERCENT = 75
# Shingles ordered last, at most: an upper bound of 1 MB for what every task receives.
FREQUENT = 1 << 17
# A unit compares two blocks of about so many nodes.
BLOCK = 1000
# Shingles counted together when looking for frequent ones.
CHUNK = 4_000_000


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included; ``n_links`` the number of other rows whose texts are linked with the row's
    own, equal texts included. Null, empty and blank texts have no shingles and link with nothing.
    Rows with a null ``doc_id`` are returned with a null component and link with
    nothing. Where a ``doc_id`` repeats, each row gets the group of its own text;
    texts that share their smallest ``doc_id`` count as one. Other columns are ignored.
    """
    docs, rows, nodes, frequent = _nodes(docs)
    cells = stored(_units(_blocks(docs, frequent)), "cells")
    # ``cells`` grows with the documents, so it is never broadcast to them.
    links = stored(_links(docs.hint("merge"), cells, nodes), "tree-links")
    groups = connected_components(links.where("a IS NOT NULL"))
    found = links.where("node IS NOT NULL").groupBy("node", "n_shingles").agg(F.sum("n_links").alias("found"))

    merged = nodes.join(groups, nodes.first_id == groups.id, "left").join(found, ["node", "n_shingles"], "left")
    n_links = (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links")
    return _of_rows(rows, nodes, merged, n_links, F.lit(0).cast("long"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, linked)``: the groups of ``near_duplicate_groups`` without counts.

    ``linked`` tells whether the row links with another; near copies under one ``doc_id`` alone
    don't count. Nulls, repeated ids and texts without words are treated as there.
    """
    docs, rows, nodes, frequent = _nodes(docs)
    groups = _connected(docs, stored(_blocks(docs, frequent), "blocks"), nodes)
    linked = ((F.col("copies") > 1) | F.col("id").isNotNull()).alias("linked")
    return _of_rows(rows, nodes, nodes.join(groups, nodes.first_id == groups.id, "left"), linked, F.lit(False))


def _nodes(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, np.ndarray]:
    """The documents as typed columns; ``(doc_id, n_shingles, node)`` of each; the distinct sets; and frequent shingles."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seen = stored(docs.mapInArrow(_sets_and_frequent, "doc_id long, n_shingles long, node long, token long, seen long"), "sets")
    rows = seen.where("token IS NULL").select("doc_id", "n_shingles", "node")
    nodes = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node", "n_shingles")
    nodes = stored(nodes.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "nodes")
    return docs, rows, nodes, _frequent(seen)


def _of_rows(rows: DataFrame, nodes: DataFrame, merged: DataFrame, value: Column, none: Column) -> DataFrame:
    """Group and ``value`` of each row's node in ``merged``; rows that cannot link get their own id and ``none``."""
    merged = merged.select("node", "n_shingles", "copies", F.coalesce("component_id", "first_id").alias("component_id"), value)
    total = nodes.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    linkable = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    joined = join_groups(linkable, stored(merged, "node-groups"), ["node", "n_shingles"], "copies", total)
    joined = joined.select("doc_id", "n_shingles", *merged.columns[3:])
    alone = rows.where("n_shingles = 0 OR doc_id IS NULL")
    return joined.union(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), none))


def _sets_and_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and key of each row's set; besides, shingles that occur three times or more among nearby rows."""
    names = ["doc_id", "n_shingles", "node", "token", "seen"]

    def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
        token, count = np.unique(np.concatenate(sets), return_counts=True)
        token, count = token[count > 2], count[count > 2]
        none = pa.nulls(len(token), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, pa.array(token.view(np.int64)), pa.array(count)], names)

    held: dict[int, np.ndarray] = {}
    total = 0
    for batch in batches:
        sizes, keys = [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            key = set_key(shingles)
            sizes.append(len(shingles))
            keys.append(key)
            held[key] = shingles
            total += len(shingles)
            if total > CHUNK:
                yield frequent(list(held.values()))
                held, total = {}, 0
        none = pa.nulls(len(sizes), pa.int64())
        arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), none, none]
        yield pa.RecordBatch.from_arrays(arrays, names)
    if held:
        yield frequent(list(held.values()))


def _frequent(seen: DataFrame) -> np.ndarray:
    """The most frequent shingles, rarest first. They only order the postings, so any choice gives the same links."""
    top = seen.where("token IS NOT NULL").groupBy("token").agg(F.sum("seen").alias("n")).where("n >= 32")
    top = top.orderBy(F.desc("n"), "token").limit(FREQUENT).select("token").toPandas()
    return top["token"].to_numpy(np.int64)[::-1].copy().view(np.uint64)


def posting_length(n: int) -> int:
    """How many shingles a set of ``n`` posts.

    Linked sets share at least 75 % of either, so at most a quarter of a set
    stands before the first shared shingle. Posting 5 % more makes linked sets
    share at least 5 % of the smaller set there, so 3.75 % of the larger, which
    rules out long texts that have only a passage in common.
    """
    return n - (PERCENT * n + 99) // 100 + max(1, n // 20)


def _blocks(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(cell, node, n_shingles, block, blocks)``: the cells in which each node meets those like it, cut into blocks."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, (4 * partitions).bit_length())
    by_token = np.argsort(frequent)
    sorted_frequent = frequent[by_token]

    def ordered(shingles: np.ndarray) -> np.ndarray:
        if not len(frequent):
            return shingles
        at = np.minimum(np.searchsorted(sorted_frequent, shingles), len(frequent) - 1)
        rank = np.where(sorted_frequent[at] == shingles, by_token[at] + 1, 0)
        return shingles[np.argsort(rank, kind="stable")] if rank.any() else shingles

    def flush(held: list[tuple[np.ndarray, int, int]]) -> Iterator[pa.RecordBatch]:
        token = np.concatenate([x[0] for x in held])
        counts = [len(x[0]) for x in held]
        node = np.repeat(np.array([x[1] for x in held], np.int64), counts)
        size = np.repeat(np.array([x[2] for x in held], np.uint32), counts)
        order = np.argsort(token)
        token, node, size = token[order], node[order], size[order]
        bucket = (token >> np.uint64(64 - bits)).astype(np.int64)
        # Within a bucket 32 more bits tell shingles apart; a clash only adds a candidate.
        short = ((token << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends = np.r_[starts[1:], len(bucket)]
        columns = [pa.array(bucket[starts])]
        for values in (short, node, size):
            columns.append(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "tokens", "nodes", "sizes"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, known = [], 0, set()
        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                node = set_key(shingles)
                if not len(shingles) or node in known:
                    continue
                known.add(node)
                posted = ordered(shingles)[: posting_length(len(shingles))]
                held.append((posted, node, len(shingles)))
                total += len(posted)
                if total > CHUNK // 2:
                    yield from flush(held)
                    held, total, known = [], 0, set()
        if held:
            yield from flush(held)

    posts = docs.where("doc_id IS NOT NULL").select("text").mapInArrow(post, "bucket long, tokens binary, nodes binary, sizes binary")
    met = posts.groupBy("bucket").applyInPandas(_meet, "cell long, node long, size long, shared long")
    met = met.groupBy("cell", "node", "size").agg(F.sum("shared").alias("shared"))
    met = met.withColumn("all_shared", F.sum("shared").over(Window.partitionBy("node", "size")))
    met = met.where(F.col("all_shared") >= F.greatest(F.lit(1), F.floor(3 * F.col("size") / 80)))
    met = stored(met.select("cell", "node", "size"), "meetings")
    blocks = stored(met.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"), "cell-sizes")
    blocks = blocks.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    placed = join_groups(met, blocks, ["cell"], "n", met.count())
    return placed.select("cell", "node", F.col("size").alias("n_shingles"), _dealt(F.col("blocks")).alias("block"), "blocks")


def _dealt(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("int")


def _units(placed: DataFrame, meets: Column | None = None) -> DataFrame:
    """``(unit, side, cell, node, n_shingles)``: each node once for every block that its own ``block`` meets.

    A block meets the first ``meets`` blocks of its cell, or all ``blocks``. ``side`` is 0 in the unit
    that compares a block with itself. In a unit of two blocks it is 1 or 2, and only
    nodes of different sides are to be compared.
    """
    meets = F.col("blocks") if meets is None else meets
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
    unit = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    return other.select(unit.alias("unit"), side.alias("side"), "cell", "node", "n_shingles")


def _connected(docs: DataFrame, blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, component_id)`` of all linked nodes, by their smallest document ids."""
    meets_first = F.when(F.col("block") == 0, F.col("blocks")).otherwise(1)
    pairs = stored(_links(docs.hint("merge"), _units(blocks, meets_first), nodes, every=False), "first-links")
    groups = connected_components(pairs)
    apart = blocks.where("block > 0")
    if apart.isEmpty():
        return groups
    groups = stored(groups, "first-groups")
    apart = apart.join(nodes, ["node", "n_shingles"]).join(groups, F.col("first_id") == F.col("id"), "left")
    apart = stored(apart.select("cell", "node", "n_shingles", F.coalesce("component_id", "first_id").alias("group")), "unmet")

    # The largest group of a cell is connected already: its nodes meet only those of other groups.
    sizes = apart.groupBy("cell", "group").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("cell").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main")).where("n > main.n")
    others, main = F.ceil((F.col("n") - F.col("main.n")) / BLOCK), F.ceil(F.col("main.n") / BLOCK)
    sizes = sizes.select("cell", "n", F.col("main.group").alias("main"), others.cast("int").alias("others"), main.cast("int").alias("mains"))
    sizes = stored(sizes, "unmet-sizes")
    placed = join_groups(apart, sizes, ["cell"], "n", apart.count())
    in_main = F.col("group") == F.col("main")
    placed = placed.withColumn("block", F.when(in_main, F.col("others") + _dealt(F.col("mains"))).otherwise(_dealt(F.col("others"))))
    rest = stored(_units(placed, F.col("others") + F.when(in_main, 0).otherwise(F.col("mains"))), "unmet-cells")
    if rest.isEmpty():
        return groups
    more = stored(_links(docs, rest, nodes, every=False), "more-links")
    return connected_components(pairs.select("a", "b").union(more.select("a", "b")))


def _meet(posts: pd.DataFrame) -> pd.DataFrame:
    """For each shingle of a bucket, runs of nodes whose sizes allow links, each named by its smallest node."""
    token = np.frombuffer(b"".join(posts["tokens"]), np.uint32)
    node = np.frombuffer(b"".join(posts["nodes"]), np.int64)
    size = np.frombuffer(b"".join(posts["sizes"]), np.uint32).astype(np.int64)
    order = np.lexsort((node, size, token))
    token, node, size = token[order], node[order], size[order]
    fresh = np.r_[True, (token[1:] != token[:-1]) | (node[1:] != node[:-1])]  # one node may post from several tasks
    token, node, size = token[fresh], node[fresh], size[fresh]
    starts = np.flatnonzero(np.r_[True, (token[1:] != token[:-1]) | (PERCENT * size[1:] > 100 * size[:-1])])
    length = np.diff(np.r_[starts, len(token)])
    cell = np.repeat(np.minimum.reduceat(node, starts), length)
    several = np.repeat(length, length) > 1
    met = pd.DataFrame({"cell": cell[several], "node": node[several], "size": size[several]})
    return met.groupby(["cell", "node", "size"]).size().rename("shared").reset_index()


def _links(docs: DataFrame, cells: DataFrame, nodes: DataFrame, every: bool = True) -> DataFrame:
    """``(a, b)``: document ids that connect every group; in other rows ``(node, n_shingles, n_links)``, to be added up.

    Without ``every``, pairs connected through others are not compared, and nothing is counted.
    """
    places = F.collect_list(F.struct("unit", "side", "cell")).alias("places")
    units = cells.groupBy("node", "n_shingles").agg(places, F.collect_set("cell").alias("cells"))
    wanted = units.join(nodes, ["node", "n_shingles"]).select(F.col("first_id").alias("doc_id"), "node", "copies", "places", "cells")
    # Texts travel, as they compress well and hashes of shingles don't.
    members = docs.join(wanted, "doc_id").withColumn("place", F.explode("places"))
    earlier = F.filter("cells", lambda cell: cell < F.col("place.cell")).alias("earlier")
    members = members.select("place.unit", "place.side", earlier, "doc_id", "node", "copies", "text")
    members = members.repartition("unit").sortWithinPartitions("unit", "doc_id")
    return members.mapInArrow(partial(_unit_links, every), "a long, b long, node long, n_shingles long, n_links long")


def _met_elsewhere(side: list[int], earlier: list[np.ndarray]) -> np.ndarray:
    """Marks the pairs of a unit that another unit compares: of one block, or together in an earlier cell."""
    sides = np.array(side)
    marks = (sides[:, None] == sides) & (sides > 0)
    cell = np.concatenate(earlier)
    row = np.repeat(np.arange(len(earlier)), [len(x) for x in earlier])
    order = np.argsort(cell, kind="stable")
    cell, row = cell[order], row[order]
    together = np.split(row, np.flatnonzero(cell[1:] != cell[:-1]) + 1)
    for rows in {x.tobytes(): x for x in together if len(x) > 1}.values():
        marks[np.ix_(rows, rows)] = True
    return marks


def _unit_links(every: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each unit; the rows of a unit follow one another."""
    names = ["unit", "side", "earlier", "doc_id", "node", "copies", "text"]
    unit, members = None, {}

    def links() -> pa.RecordBatch:
        side, earlier, ids, copies, sets = zip(*members.values(), strict=True)
        left, right = linked_pairs(list(sets), PERCENT, _met_elsewhere(side, earlier), every)
        first = first_connected(len(ids), left, right)
        ids, copies = np.array(ids, np.int64), np.array(copies, np.int64)
        n_links = np.zeros(len(ids), np.int64)
        if every:
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
        joined, counted = np.flatnonzero(first != np.arange(len(ids))), np.flatnonzero(n_links)
        size = np.array([len(x) for x in sets], np.int64)
        pairs = [ids[joined], ids[first[joined]]]
        counts = [np.array(list(members), np.int64)[counted], size[counted], n_links[counted]]
        columns = [pa.concat_arrays([pa.array(x), pa.nulls(len(counted), pa.int64())]) for x in pairs]
        columns += [pa.concat_arrays([pa.nulls(len(joined), pa.int64()), pa.array(x)]) for x in counts]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "node", "n_shingles", "n_links"])

    for batch in batches:
        for key, side, earlier, doc_id, node, copies, text in zip(*(batch.column(c) for c in names), strict=True):
            if key.as_py() != unit:
                if len(members) > 1:
                    yield links()
                unit, members = key.as_py(), {}
            shingles = shingle_set(text.as_py())
            if set_key(shingles) == node.as_py():  # a repeated id may have other texts too
                cells = earlier.values.to_numpy(zero_copy_only=False)
                members[node.as_py()] = (side.as_py(), cells, doc_id.as_py(), copies.as_py(), shingles)
    if len(members) > 1:
        yield links()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents of a folder."""
    return near_duplicate_groups(documents(spark, folder))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows with a null ``doc_id`` come after all others. Each row is grouped by its own
    text, also where its ``doc_id`` repeats; of rows that repeat both, one stays.
    """
    key = row_key(F.col("text").cast("string"))
    groups = near_duplicate_classes(docs.select(key.alias("doc_id"), "text")).where("linked")
    groups = groups.groupBy(F.col("doc_id").alias("row_key")).agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    ids = docs.select(key.alias("row_key"), F.col("doc_id").cast("long").alias("doc_id")).distinct()
    members = stored(groups.join(ids, "row_key"), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = members.groupBy("component_id").agg(first).select(F.col("first.row_key").alias("row_key"), F.lit(True).alias("kept"))
    marks = members.join(kept, "row_key", "left").select("row_key", "n", F.coalesce("kept", F.lit(False)).alias("kept"))
    return keep_rows(docs, key, marks.where("n > 1 OR NOT kept"))

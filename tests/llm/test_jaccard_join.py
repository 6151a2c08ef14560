import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from harborlens.llm import jaccard_join
from harborlens.llm.jaccard_join import keep_one_of_each_group, near_duplicate_classes, near_duplicate_groups, near_duplicates
from harborlens.llm.signature_tree import first_connected, linked_pairs


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def brute_force(rows):
    """(doc_id, set size, smallest reachable id, number of links) by comparing all pairs."""
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    links = dict.fromkeys(ids, 0)
    for i in ids:
        for j in ids:
            if i < j and linked(sets[i], sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i], links[i]) for i in ids}


def result(df):
    return {tuple(r) for r in df.select("doc_id", "n_shingles", "component_id", "n_links").collect()}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def made_up_rows():
    """Chains of ever more edited copies, a passage shared by unrelated texts, and odd rows."""
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \t\n", "One", "one ", "one two three", "ONE two\x0bthree", "É a b c d", "é a b c d", "a b c"]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, 300))]
        for _ in range(rng.randrange(1, 9)):
            words = edited(words, rng.randrange(0, 5), rng)
            texts.append(" ".join(words))
        texts.append(" ".join(words[: len(words) * 4 // 5]))
    texts += [" ".join([*(f"u{rng.randrange(9999)}" for _ in range(rng.randrange(5, 90))), *passage]) for _ in range(80)]
    texts += ["same same same " * 3000] * 3
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(near_duplicate_groups(docs)) == brute_force(rows)
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)  # large cells are then cut into blocks
    assert result(near_duplicate_groups(docs)) == brute_force(rows)


def test_groups_without_counts_match_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = {(i, size, group, links > 0) for i, size, group, links in brute_force(rows)}
    for block in (jaccard_join.BLOCK, 7):
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        assert {tuple(r) for r in near_duplicate_classes(docs).collect()} == expected
    assert near_duplicate_classes(docs.limit(0)).collect() == []


def test_texts_of_a_large_group_are_not_sent_to_every_block(spark, monkeypatch):
    """300 near copies in 15 blocks or more: each text travels about twice, not 15 times."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(edited(words, 2, rng))) for i in range(300)], "doc_id long, text string")
    sent, links = [], jaccard_join._links

    def counted(docs, cells, *args, **kwargs):
        sent.append(cells.groupBy("cell").count().agg({"count": "max"}).first()[0])
        return links(docs, cells, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    monkeypatch.setattr(jaccard_join, "_links", counted)
    assert {r.component_id for r in near_duplicate_classes(docs).collect()} == {0}
    assert len(sent) == 1 and sent[0] < 3 * 300


def test_groups_of_the_small_tables(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    assert result(near_duplicates(spark, f"{data_root}/sf0.001")) == brute_force(rows)


def test_null_ids_repeated_rows_and_clashing_columns(spark):
    rows = [(None, "a b c d e f", 1, 2), (4, "a b c d e f", 1, 2), (4, "a b c d e f", 1, 2), (2, "A b c d e f", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int, node int")
    got = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert got == [(2, 2, 2, 2), (4, 2, 2, 2), (4, 2, 2, 2), (None, 2, None, 0)]
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [2]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=80))
def test_tree_finds_exactly_the_linked_sets(sets):
    left, right = linked_pairs([np.array(sorted(s), np.uint64) for s in sets], 75)
    every = [(i, j) for j in range(len(sets)) for i in range(j) if linked(sets[i], sets[j])]
    assert sorted((min(p), max(p)) for p in zip(left.tolist(), right.tolist(), strict=True)) == sorted(every)

    of = list(range(len(sets)))
    for i, j in every:
        of = [of[i] if x == of[j] else x for x in of]
    few = linked_pairs([np.array(sorted(s), np.uint64) for s in sets], 75, every=False)
    assert len(few[0]) <= len(left)
    for pairs in ((left, right), few):
        assert first_connected(len(sets), *pairs).tolist() == [of.index(x) for x in of]

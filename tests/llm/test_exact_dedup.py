import hashlib
import string

import pytest

from harborlens.llm import exact_dedup
from harborlens.llm.exact_dedup import directory, exact_duplicates, keep_last_of_equal_texts
from tests.llm.conftest import pairs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", ["odd_docs", "small_docs"])
@pytest.mark.parametrize("capacity", [exact_dedup.CAPACITY, 2])
def test_groups_are_those_of_equal_texts(request, name, capacity, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CAPACITY", capacity)  # 2 splits buckets and spreads frequent texts
    docs = request.getfixturevalue(name)
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=repr) == brute_force(pairs(docs))


def test_equal_keys_do_not_merge_different_texts(odd_docs, monkeypatch):
    """All texts get the same key, so only comparing them tells them apart."""
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: exact_dedup.F.lit(7).cast("long"))
    assert sorted(map(tuple, exact_duplicates(odd_docs).collect()), key=repr) == brute_force(pairs(odd_docs))


def test_buckets_split_until_they_fit(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id) AS key")
    slots, bits = directory(keys, 100)
    placed = keys.withColumn("slot", exact_dedup.slot_of("key", bits)).join(slots, "slot")
    sizes = [r["count"] for r in placed.groupBy("bucket").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 100 and len(sizes) < 2**bits


def test_one_document_of_each_text_stays(odd_docs):
    kept = keep_last_of_equal_texts(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and 5 in ids and 4 not in ids and 1 in ids and 0 not in ids
    assert keep_last_of_equal_texts(odd_docs.limit(0)).collect() == []

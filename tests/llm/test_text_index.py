import string

import pytest
from pyspark.sql import functions as F

from harborlens.llm import text_index
from harborlens.llm.text_index import TextIndex
from harborlens.session import work_dir
from tests.llm.conftest import pairs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture
def root(spark):
    return work_dir(spark, "text-index-test", fresh=True)


def bucket_sizes(index):
    return [r.n for r in index.directory()[1].groupBy("bucket").agg(F.sum("entries").alias("n")).collect()]


def test_new_documents_are_checked_against_stored_texts(spark, root, odd_docs, small_docs, monkeypatch):
    """Three additions, with buckets so small that they split, and merged after two parts."""
    monkeypatch.setattr(text_index, "PARTS", 2)
    index, known = TextIndex(spark, root, capacity=20), {}
    docs = small_docs.select("doc_id", "text")
    for batch in (docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 = 1"), odd_docs.select("doc_id", "text")):
        rows = [(i, (t or "").translate(LOWER)) for i, t in pairs(batch)]
        expected = [(i, t in known, known.get(t)) for i, t in rows]
        assert sorted(map(tuple, index.find(batch).collect()), key=repr) == sorted(expected, key=repr)
        index.add(batch)
        for text in {t for _, t in rows} - set(known):
            known[text] = max((i for i, t in rows if t == text and i is not None), default=None)
    sizes = bucket_sizes(index)
    assert sum(sizes) == len(known) and max(sizes) <= 20
    version = index.directory()[0]
    index.add(odd_docs)
    assert index.directory()[0] == version


def test_buckets_cover_all_keys(spark, root):
    index = TextIndex(spark, root, capacity=3)
    index.add(spark.range(40).selectExpr("id AS doc_id", "concat('text ', id) AS text"))
    buckets = [r.bucket for r in index.directory()[1].select("bucket").distinct().collect()]
    assert sum(2.0 ** -(b.bit_length() - 1) for b in buckets) == 1


def test_only_buckets_of_the_new_texts_are_read(spark, root):
    index = TextIndex(spark, root, capacity=50)
    index.add(spark.range(2000).selectExpr("id AS doc_id", "concat('text ', id) AS text"))
    entries = index.entries(index.directory()[1].where("bucket % 7 = 0"))
    assert "dynamicpruning" in entries._jdf.queryExecution().executedPlan().toString()


def test_a_stopped_addition_changes_nothing(spark, root, monkeypatch):
    index = TextIndex(spark, root, capacity=2)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    more = spark.createDataFrame([(3, "c"), (4, "d"), (5, "A")], "doc_id long, text string")
    index.add(first)
    with monkeypatch.context() as stop:
        stop.setattr(type(first), "coalesce", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            index.add(more)
    assert sorted(map(tuple, index.find(more).collect())) == [(3, False, None), (4, False, None), (5, True, 1)]
    index.add(more)
    assert sorted(map(tuple, index.find(more).collect())) == [(3, True, 3), (4, True, 4), (5, True, 1)]


def test_empty_tables(spark, root):
    index = TextIndex(spark, root)
    none = spark.createDataFrame([], "doc_id long, text string")
    index.add(none)
    assert index.find(none).collect() == [] and index.directory()[0] == 0

"""Stages that drop documents, where ids are null or carry several texts. All texts are made up for the tests."""

from harborlens.llm.exact_dedup import keep_last_of_equal_texts
from harborlens.llm.jaccard_join import keep_one_of_each_group
from harborlens.llm.language_id import drop_unknown_languages
from tests.llm.conftest import pairs

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen"


def kept(spark, stage, rows):
    return sorted(pairs(stage(spark.createDataFrame(rows, "doc_id long, text string, lang string"))), key=repr)


def test_equal_texts_leave_one_row(spark):
    rows = [(1, "a", None), (1, "b", None), (2, "A", None), (None, "a", None), (None, "c", None), (None, "c", None), (3, "d", None), (3, "d", None)]
    assert kept(spark, keep_last_of_equal_texts, rows) == [(1, "b"), (2, "A"), (3, "d"), (None, "c")]


def test_near_duplicates_leave_one_row(spark):
    near, nearer, other = f"{LONG} x", f"{LONG} y", "a text of its own under an id that repeats"
    rows = [(1, LONG, None), (2, near, None), (2, other, None), (None, nearer, None), (None, "no id", None), (4, "twice", None), (4, "twice", None)]
    assert kept(spark, keep_one_of_each_group, rows) == sorted([(1, LONG), (2, other), (None, "no id"), (4, "twice")], key=repr)


def test_texts_without_a_language_go_alone(spark):
    rows = [(i, LONG, "en") for i in range(10)] + [(3, "123", None), (None, "456", None), (None, LONG, None)]
    assert kept(spark, drop_unknown_languages, rows) == sorted([*((i, LONG) for i in range(10)), (None, LONG)], key=repr)

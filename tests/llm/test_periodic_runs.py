"""Runs against a search over all periods."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from harborlens.llm import periodic_runs as module
from harborlens.llm.periodic_runs import find_runs, periodic_runs, run_report
from tests.llm.conftest import pairs


def runs_by_search(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        first = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - first >= max(12, 2 * period):
                    found.setdefault((first, i + period - first), period)
                first = i + 1
    return sorted(((*place, period) for place, period in found.items()), key=lambda r: (r[0], r[2]))


pieces = st.lists(st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 9)), min_size=1, max_size=5)


@settings(max_examples=500, deadline=None)
@given(pieces)
def test_all_runs_are_found(parts):
    symbols = [ord(c) for text, times in parts for c in text * times]
    assert find_runs(symbols) == runs_by_search(symbols)


def collapsed_by_search(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(rows, found):
    want = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_search(words) if len(words) < 3000 else None
        want.append((doc_id, runs, None if runs is None else collapsed_by_search(words, runs)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    for (a, runs, text), (b, r, t) in zip(sorted(want, key=repr), sorted(got, key=repr), strict=True):
        assert a == b and (runs is None or (runs, text) == (r, t))


def test_documents_and_looping_texts(spark, small_docs, odd_docs, monkeypatch):
    monkeypatch.setattr(module, "TOGETHER", 30_000)
    check(pairs(odd_docs), periodic_runs(odd_docs))
    draw = random.Random(5)
    looping = []
    for doc_id, text in pairs(small_docs):
        words = (text or "").split()[:1500]
        at, period = draw.randrange(len(words) + 1), draw.randint(1, 40)
        looping.append((doc_id, " ".join(words[:at] + words[at : at + period] * draw.randint(1, 6) + words[at:])))
    check(looping, periodic_runs(spark.createDataFrame(looping, "doc_id long, text string")))


def test_report(spark):
    docs = spark.createDataFrame([(1, "x " * 12 + "a b c " * 5), (2, None), (3, "one two")], "doc_id long, text string")
    found = periodic_runs(docs)
    rows = {r.doc_id: tuple(r)[1:6] for r in run_report(found).collect()}
    assert rows == {1: (2, 12, 15, 3, 5000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
    assert {r.doc_id: r.collapsed for r in found.collect()} == {1: "x a b c", 2: "", 3: "one two"}
    assert periodic_runs(docs.limit(0)).collect() == []

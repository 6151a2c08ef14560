import random
import re

from harborlens.llm.license_notices import NOTICES, PHRASES, find_notices, licence_report
from tests.llm.conftest import pairs


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def exact_places(text):
    found, line = [], words(text)
    for notice in NOTICES:
        phrase = notice.words.split()
        found += [(i, notice.label) for i in range(len(line)) if line[i : i + len(phrase)] == phrase]
    return sorted(found)


def made_up_rows():
    rng = random.Random(4)
    parts = ["Under the MIT License", "under", "the", "mit", "license", "Apache License, Version 2", "version", "CC-BY-NC", "cc by", "nc", "é", ".", "apache license version 20"]
    return [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(parts, k=rng.randrange(25)))) for i in range(400)]


def check(docs):
    rows = pairs(docs)
    got = sorted(((r.doc_id, r.n_words, sorted((n.first_word, n.label) for n in r.notices if not n.edits)) for r in find_notices(docs).collect()), key=repr)
    assert got == sorted(((i, len(words(t)), exact_places(t)) for i, t in rows), key=repr)


def test_exact_places_match_a_plain_search(spark, odd_docs, small_docs):
    check(spark.createDataFrame(made_up_rows(), "doc_id long, text string"))
    check(odd_docs)
    check(small_docs)
    assert find_notices(odd_docs.limit(0)).collect() == []


def test_misspelt_notices(spark):
    texts = {
        "Used unter the MIT licence here": ["mit"],
        "under the MTI license": [],
        "under the bsd license": [],
        "apache licens version 2": ["apache-2"],
        "apache license version 1": [],
        "cc by xx": [],
        "Licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "gnu generel public licence version 3": [],
        "gnu general pubic licence version 3": ["gpl-3"],
        "gnu general public license version 4": [],
        "gnu lesser general public license version 3": ["lgpl-3"],
        "GNU Affero Genral Public License, Version 3.0": ["agpl-3"],
        "the 3-clause BSD licence": ["bsd-3"],
        "the 4-clause BSD license": [],
        "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
        "permission is hereby granted, free of charge, to any persons obtaining a copy": ["mit"],
        "permission is hereby denied to any person obtaining a copy": [],
        "x" * 70_000 + " under thee mit license": ["mit"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [n.label for n in r.notices] for r in find_notices(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    place = next(r for r in find_notices(docs).collect() if r.doc_id == 0).notices[0]
    assert (place.first_word, place.n_words, place.edits, place.found) == (1, 4, 2, "unter the mit licence")


def test_report_counts_its_own_phrases_only(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    for r in licence_report(spark, f"{data_root}/sf0.01").collect():
        line = words(texts[r.doc_id])
        found = [(i, n.label) for n in PHRASES for i in range(len(line)) if line[i : i + len(n.words.split())] == n.words.split()]
        places = [i for i, _ in found]
        want = (len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))
        assert (r.n_base, r.first_word, r.last_word, r.base_labels) == want


def test_report_of_a_folder(spark, data_root):
    for r in licence_report(spark, f"{data_root}/sf0.001").collect():
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert (r.n_base == 0) == (r.first_word is None)

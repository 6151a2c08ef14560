"""The whole preparation of a small corpus."""

from itertools import combinations

import corpus_pipeline
from harborlens.llm.language_id import drop_unknown_languages


def shingles(text):
    words = text.lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_kept_documents_are_clean_distinct_and_packed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    assert max(p.offset + len(p.ids) // 4 for p in pieces) <= 2048
    for doc_id in kept:
        own = sorted((p.start, len(p.ids) // 4, p.doc_tokens) for p in pieces if p.doc_id == doc_id)
        assert sum(n for _, n, _ in own) == own[0][2] and own[0][0] == 0

    sets = {i: shingles(texts[i]) for i in texts if texts[i] and texts[i].strip()}

    def alike(a, b):
        return 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    assert not any(alike(a, b) for a, b in combinations(sorted(kept & set(sets)), 2))
    # What is gone has a kept document that it leads to, or no known language.
    known = {r.doc_id for r in drop_unknown_languages(docs).collect()}
    gone = known - kept
    reached, grown = set(kept), True
    while grown:
        grown = {a for a in gone - reached if any(alike(a, b) for b in reached & set(sets))}
        reached |= grown
    assert gone <= reached

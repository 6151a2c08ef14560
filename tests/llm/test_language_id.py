import random
import zlib

import numpy as np

from harborlens.llm.language_id import Scorer, _CHARACTERS, _codes, bits, drop_unknown_languages, fit, learn, merged, predict


def held_out(row):
    return zlib.crc32(str(row.doc_id).encode()) % 5 == 0


def test_held_out_documents_get_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").collect()
    models = fit(spark.createDataFrame([r for r in rows if not held_out(r)], docs.schema))
    asked = {r.doc_id: r.lang for r in rows if held_out(r)}
    found = {r.doc_id: r for r in predict(docs, models).collect()}
    assert sum(found[i].lang_pred == lang for i, lang in asked.items()) >= 0.99 * len(asked)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert not any(r.rejected for r in found.values() if r.lang_pred != "und")


def test_probabilities_of_next_characters_sum_to_one():
    levels = learn(["the cat sat on the mat", "that hat", "a tale of the sea"])
    seen = "thecasonmfl"
    words = [*(f"th{c}" for c in seen), "thq", "th"]
    codes, places = _codes(words)
    p = 2 ** -bits(merged([levels]), codes, places)[:, 0]
    third = p[2::4]  # each of these words, and the end of the last, has four scored places
    unseen = third[len(seen)] * (_CHARACTERS - len(seen) - 1)
    assert abs(sum(third) - third[len(seen)] + unseen - 1) < 1e-3


def test_number_signs_are_no_letters_and_long_words_are_not_kept(spark, small_docs):
    models = fit(small_docs)
    signs = spark.createDataFrame(list(enumerate(["½ ² ①", "Ⅷ", "٣ 12_3"])), "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in predict(signs, models).collect()} == {("und", 0.0)}
    scorer, text = Scorer(models.levels), "wordwithoutend" * 50_000
    whole = scorer.totals([text, "short"])
    assert list(scorer.row) == ["short"] and whole[0, -1] == len(text) + 1
    assert np.allclose(scorer.totals(["short", text])[::-1], whole)


def test_a_language_of_long_texts_only_is_learned(spark):
    rows = [(i, f"{w} " * 9_000, lang) for i in range(12) for w, lang in ((f"hello{'x' * i} world", "en"), (f"слово{'я' * i} дело", "ru"))]
    models = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models.languages == ["en", "ru"]


def test_odd_rows(spark, odd_docs):
    models = fit(odd_docs)
    got = {r.doc_id: r for r in predict(odd_docs, models).collect()}
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0, True) for i in (0, 1, 2))
    assert got[4].lang_pred == "en"
    nothing = fit(odd_docs.limit(0))
    assert {r.lang_pred for r in predict(odd_docs, nothing).collect()} == {"und"}
    assert predict(odd_docs.limit(0), models).collect() == []
    kept = drop_unknown_languages(odd_docs)
    assert kept.columns == odd_docs.columns and {0, 1, 2}.isdisjoint(r.doc_id for r in kept.collect())


def test_foreign_texts_are_rejected(spark, small_docs):
    """Made up for the test: letters in no order, and a script that no document uses."""
    rng = random.Random(2)
    noise = " ".join("".join(rng.choices("bcdfgjkqvwxz", k=7)) for _ in range(200))
    odd = spark.createDataFrame([(-1, noise), (-2, "слово за словом " * 40)], "doc_id long, text string")
    assert all(r.rejected for r in predict(odd, fit(small_docs)).collect())

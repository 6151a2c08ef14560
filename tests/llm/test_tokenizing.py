"""Encoding, counting, packing and record files against the tokenizer libraries themselves."""

import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from harborlens.llm import byte_bpe, packing, shingles, token_counts, token_records
from harborlens.llm.byte_bpe import Encoder, decode, encode, few_rows, read_ranks
from harborlens.llm.packing import best_cuts, pack
from harborlens.llm.token_counts import count_tokens, split_words
from harborlens.llm.token_records import frame, read_records, unframe, write_records
from harborlens.llm.tokenizer_files import SPLIT, tokenizer_file
from harborlens.session import work_dir
from tests.llm.conftest import pairs

BPE = tokenizer_file("byte_bpe_50k.json")
MULTI = tokenizer_file("byte_bpe_multi_50k.tiktoken")
PIECES = tokenizer_file("piece_bpe_32k.model")


def library_ids(rows, end):
    tokenizer = Tokenizer.from_buffer(BPE)
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, end]) for i, t in rows]


def by_id(rows):
    return sorted(rows, key=repr)


@pytest.fixture(params=["odd_docs", "small_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


def test_encoding_matches_tiktoken_and_decodes_to_the_text(docs):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(MULTI), special_tokens={})
    got = [(r.doc_id, r.ids, bytes(r.decoded)) for r in decode(encode(docs, MULTI), MULTI).collect()]
    assert by_id(got) == by_id((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in pairs(docs))


def test_null_and_unknown_ids(spark):
    ids = spark.createDataFrame([(1, None), (2, []), (3, [0, 1])], "doc_id long, ids array<int>")
    token = {rank: token for token, rank in read_ranks(MULTI).items()}
    assert [(r.ids, bytes(r.decoded)) for r in decode(ids, MULTI).orderBy("doc_id").collect()] == [(None, b""), ([], b""), ([0, 1], token[0] + token[1])]
    with pytest.raises(Exception, match="(?i)index|no token"):
        decode(spark.createDataFrame([(1, [len(token)])], "doc_id long, ids array<int>"), MULTI).collect()


@pytest.mark.parametrize("sizes", [[], [None], [0, 0], [400] * 9, [5_000, None, 1, 999, 1, 0, 2_500, 3]])
def test_large_batches_are_worked_on_a_few_rows_at_a_time(sizes, monkeypatch):
    monkeypatch.setattr(byte_bpe, "TOGETHER", 1_000)
    batch = pa.RecordBatch.from_pydict({"size": pa.array(sizes, pa.int32())})
    slices = [rows.column("size").to_pylist() for rows in few_rows(batch, batch.column("size"))]
    assert sum(slices, []) == sizes
    assert all(rows and sum(n or 0 for n in rows[1:]) <= 1_000 for rows in slices)


def test_encoder_remembers_no_long_pre_tokens():
    """Long texts without blanks, made up for the test, are encoded but not remembered."""
    encoder = Encoder(MULTI, SPLIT)
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(MULTI), special_tokens={})
    texts = [f"short {chr(0x4E00 + i) * 5_000} {chr(0x4E00 + i) * 5_000}" for i in range(20)]
    assert [ids.tolist() for ids in encoder.ids(texts)] == [library.encode_ordinary(t) for t in texts]
    assert "short" in encoder._known and max(map(len, encoder._known)) <= 64


def test_counts_match_sentencepiece(docs):
    model = SentencePieceProcessor(model_proto=PIECES)
    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in pairs(docs)]
    assert by_id(map(tuple, count_tokens(docs, PIECES).collect())) == by_id(want)
    assert count_tokens(docs.limit(0), PIECES).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab ▁\n\té中,.", max_size=12))
def test_words_put_together_are_the_text(text):
    blanks = text.replace("▁", " ")
    assert " ".join(split_words(text)).replace(" ", "") == blanks.replace(" ", "")
    assert len(split_words(text)) + sum(w.count(" ") for w in split_words(text)) == (blanks.count(" ") + 1 if text else 0)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab ▁\n\té中,.", max_size=8), max_size=8))
def test_texts_split_together_have_the_same_words(texts):
    lists, places = token_counts.word_lists(pa.array(texts, pa.string()))
    assert [(texts[i], words) for i, words in zip(places, lists.to_pylist(), strict=True)] == [(texts[i], split_words(texts[i])) for i in places]
    assert sorted(places) == list(range(len(texts)))


def test_each_word_of_texts_counted_together_is_encoded_once(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE", 3)
    model, known, encoded = token_counts.WordModel(PIECES), {"the": 1}, []
    monkeypatch.setattr(model, "lengths", lambda words, count=model.lengths: encoded.extend(words) or count(words))
    texts = ["the harbour the harbour", "", "a harbour  ", "the pier a pier"]
    for _ in range(2):
        counts = token_counts._sums(pa.array(texts), model, known).tolist()
        assert counts == [len(model.model.encode(t)) for t in texts]
    assert len(known) == 3 and len(encoded) == len({*encoded}) + len({*encoded} - {*known})


@pytest.mark.parametrize("together", [packing.TOGETHER, 3000])
def test_packing_keeps_every_token_once_with_little_padding(docs, together, monkeypatch):
    monkeypatch.setattr(packing, "TOGETHER", together)
    pieces = pack(docs.coalesce(1), BPE).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + len(ids)
        texts.setdefault(p.doc_id, []).append((p.start, p.doc_tokens, ids))
    assert max(sequences.values()) <= 2048
    for doc_id, ids in dict(library_ids(pairs(docs), 1)).items():
        found = texts[doc_id]
        repeats = sum(start == 0 for start, _, _ in found)
        assert {total for _, total, _ in found} == {len(ids)}
        assert sum(len(part) for _, _, part in found) == repeats * len(ids)
        assert all(part == ids[start : start + len(part)] for start, _, part in found)
    if together > 3000 and len(sequences) > 50:
        assert sum(sequences.values()) > 0.98 * 2048 * len(sequences)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9), st.sampled_from([0, 1, 5])), min_size=1, max_size=12))
def test_cuts_cost_least(steps):
    ends = np.cumsum([s for s, _ in steps])
    penalty = dict(zip(ends.tolist(), (p for _, p in steps), strict=True))

    def cost(cuts):
        return sum(9 - (b - a) + penalty[b] for a, b in zip([0, *cuts], cuts))

    def best(at):
        """All ways to go on from a cut."""
        if at == ends[-1]:
            return 0
        return min(9 - (e - at) + penalty[e] + best(e) for e in ends.tolist() if 0 < e - at <= 9)

    cuts = best_cuts(ends, np.array([p for _, p in steps]), 9)
    assert cuts[-1] == ends[-1] and max(np.diff([0, *cuts])) <= 9
    assert cost(cuts) == best(0)


def test_records_hold_all_ids_in_order_of_id(spark, docs):
    index = write_records(docs, work_dir(spark, "records", fresh=True), BPE)
    back = sorted(read_records(index).collect(), key=lambda r: (r.part, r.before))
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in back]
    assert by_id(got) == by_id(library_ids(pairs(docs), 2))
    ids = [r.doc_id for r in back]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    some = index.where("doc_id % 3 = 1").orderBy(F.xxhash64("doc_id")).persist()  # any choice in any order
    assert [r.doc_id for r in read_records(some).collect()] == [r.doc_id for r in some.collect()] != []


def test_starts_and_checksums_of_stored_documents(spark, data_root):
    """Over several files, against the ids of the library in one row."""
    got = {r.doc_id: tuple(r)[1:] for r in token_records.stored_documents(spark, f"{data_root}/sf0.001").collect()}
    want, start = {}, 0
    for doc_id, ids in sorted(library_ids(pairs(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")), 2)):
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_word_memory_holds_no_long_words(spark):
    """Long texts without blanks, made up for the test, are counted and hashed but not remembered."""
    long = [chr(0x4E00 + i) * 5_000 for i in range(50)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(long)], "doc_id long, text string")
    model = SentencePieceProcessor(model_proto=PIECES)
    assert [r.n_tokens for r in count_tokens(docs, PIECES).orderBy("doc_id").collect()] == [len(model.encode(t)) for t in long]
    for text in long:
        shingles.shingle_set(text)
    assert max(map(len, shingles._hashes), default=0) <= 64


def test_layout_of_a_record_and_damage():
    record = frame(b"body")
    masked = zlib.crc32(b"body")
    masked = ((masked >> 15 | masked << 17) + 0xA282EAD8) % 2**32
    assert record[:8] == struct.pack("<Q", 4) and record[12:16] == b"body" and record[16:] == struct.pack("<I", masked)
    assert unframe(record) == b"body"
    rng = random.Random(1)
    for _ in range(50):
        at = rng.randrange(len(record))
        damaged = record[:at] + bytes([record[at] ^ 1 << rng.randrange(8)]) + record[at + 1 :]
        with pytest.raises(ValueError):
            unframe(damaged)
    assert token_records.masked_checksum(b"") == 0xA282EAD8

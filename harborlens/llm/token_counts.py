"""Token counts of whole texts for a sentencepiece BPE model, without encoding whole texts.

No piece of such a model has a blank after another sign, so merges never reach
over the start of a word, and the count of a text is the sum over its words. Texts
are split by Arrow, some million bytes at a time, and Python sees each distinct word
of them once. A broadcast table holds the lengths of the words that are frequent in
the corpus; each task encodes other words and remembers them while there is room. No
word is shuffled to be counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from harborlens.llm.byte_bpe import few_rows
from harborlens.llm.storage import documents
from harborlens.llm.tokenizer_files import tokenizer_file

# Words in the broadcast table, at most: a few MB. It only saves time; every count is exact without it.
FREQUENT = 1 << 16
# A task names a word frequent when it is at least this share of the words in one of its batches.
SHARE = 1 / 20_000
# Words whose lengths a task remembers, frequent ones included, and the most characters of such a word.
CACHE, LONGEST = 1 << 18, 64
# Texts are split together until they have so many bytes: the more, the fewer words are looked up again.
TOGETHER = 1 << 23
# Words encoded at once.
ENCODED = 1 << 13
_BLANK = "▁"  # the model's own sign for a blank
_WORDS = re.compile(" +[^ ]*").findall
# Texts with more than single blanks between words.
_OTHER_BLANKS = rf"\A\z|\A |  | \z|{_BLANK}"


class WordModel:
    """Lengths of words in tokens."""

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        probe = "  a  ﬁ "
        kept = "".join(self.model.encode(probe, out_type=str)) == (" " + probe).replace(" ", _BLANK)
        if not kept or any(re.search(f"[^{_BLANK}]{_BLANK}", p) for p in pieces):
            raise ValueError("this model changes texts or merges across words; its counts don't add up over words")
        # A text of no words has no tokens, but a single blank at the end of a text has.
        self.blank = len(self.model.encode("\n ")) - len(self.model.encode("\n"))

    def lengths(self, words: list[str]) -> list[int]:
        found: list[int] = []
        for some in map(list, batched(words, ENCODED)):  # the ids of all words would take more memory than the words
            found += [len(x) if w else self.blank for w, x in zip(some, self.model.encode(some, num_threads=1), strict=True)]
        return found


@lru_cache(maxsize=1)
def _word_model(content: bytes) -> WordModel:
    return WordModel(content)


def split_words(text: str) -> list[str]:
    """Words with the blanks before them, less the one blank that the model puts before every text."""
    if _BLANK in text:
        text = text.replace(_BLANK, " ")
    words = text.split(" ")
    return words if "" not in words else [w[1:] for w in _WORDS(" " + text)] if text else []


def _frequent(docs: DataFrame) -> list[str]:
    """The corpus's most frequent words. Tasks pass on only words that are frequent in a batch, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = pc.value_counts(pc.split_pattern(pc.fill_null(batch.column("text"), ""), " ").flatten())
            word, n = seen.field("values"), seen.field("counts")
            least = max(2, (pc.sum(n).as_py() or 0) * SHARE)
            often = pc.and_(pc.greater_equal(n, least), pc.less(pc.utf8_length(word), LONGEST))
            yield pa.RecordBatch.from_arrays([word.filter(often), n.filter(often)], ["word", "n"])

    top = docs.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in top.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]


def word_lists(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """:func:`split_words` of every text, and the place of each list's text: those that Arrow can split come first."""
    other = pc.match_substring_regex(texts, _OTHER_BLANKS)
    lists = pc.split_pattern(texts.filter(pc.invert(other)), " ")
    rest = pa.array(map(split_words, texts.filter(other).to_pylist()), lists.type)
    return pa.concat_arrays([lists, rest]), np.argsort(other.to_numpy(zero_copy_only=False), kind="stable")


def _sums(texts: pa.Array, model: WordModel, known: dict[str, int]) -> np.ndarray:
    """Tokens of each text. ``known`` gets the lengths of new words while it has room."""
    lists, places = word_lists(texts)
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = list(map(known.get, distinct))
    new = [word for word, n in zip(distinct, found, strict=True) if n is None]
    lengths = model.lengths(new)
    short = ((word, n) for word, n in zip(new, lengths, strict=True) if len(word) <= LONGEST)
    known.update(islice(short, CACHE - len(known)))
    later = iter(lengths)
    each = np.fromiter((next(later) if n is None else n for n in found), np.int64, len(found))
    before = np.r_[0, np.cumsum(each[words.indices.to_numpy()])]
    sums = np.empty(len(texts), np.int64)
    sums[places] = np.diff(before[np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]])
    return sums


def count_tokens(docs: DataFrame, model_file: bytes) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    ``n_bytes`` is the length in UTF-8. Null and empty texts have 0 of both.
    Repeated rows are counted each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = _frequent(docs.select("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(dict(zip(words, _word_model(model_file).lengths(words), strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = _word_model(model_file), dict(frequent.value)
        for batch in batches:
            for rows in few_rows(batch, pc.binary_length(batch.column("text")), TOGETHER):
                texts = pc.fill_null(rows.column("text"), "")
                size, counts = pc.binary_length(texts).cast(pa.int64()), pa.array(_sums(texts, model, known))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), size, counts], ["doc_id", "n_bytes", "n_tokens"])

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document, and whether they exceed ``limit``."""
    counts = count_tokens(documents(spark, folder), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

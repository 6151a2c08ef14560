"""Language identification with character models of each language.

Each language has an interpolated Kneser-Ney model of the letters in its words,
kept as sorted arrays of hashed n-grams. A text belongs to the language whose
model needs the fewest bits per letter. Texts that need far more bits than held
back texts of that language are rejected.

Scores add up over words, so a worker scores each distinct word once and then
only sums. Models are learned from a bounded number of labelled texts per
language; everything else covers whole texts and all rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.llm.rows import keep_rows, row_key
from harborlens.llm.storage import documents

ORDER = 5
# Labelled texts to learn from, about so many per language, and so many characters of each.
SAMPLE, SAMPLE_LENGTH = 600, 20_000
# Words that a Python worker remembers, and the most characters of such a word.
CACHE, LONGEST = 1 << 18, 64
# Texts split into words at once, new words scored at once, and characters scored at once: they bound a worker's memory.
TOGETHER, NEW, PLACES = 128, 1 << 13, 1 << 18
UNKNOWN = "und"
# A long text is rejected only if it needs at least so many bits a letter more than usual,
# however much alike the held back texts are.
LEAST_EXCESS = 1.0
# Letters from which on a text counts as long.
LONG = 400
# Share of a word's first-order probability that is spread over characters never seen.
_CHARACTERS = 1 << 17
_LETTERS = regex.compile(r"\p{L}+").findall
_BEGIN, _END = 2, 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Level:
    """One order of a model: discounted shares of n-grams, and what each context leaves to the order below."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words, each after ``ORDER - 1`` begin marks and before an end mark; and the scored places."""
    begin, end = chr(_BEGIN) * (ORDER - 1), chr(_END)
    codes = np.frombuffer("".join([f"{begin}{w}{end}" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.astype(np.uint64), np.flatnonzero(codes != _BEGIN)


def _hashes(codes: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each place, for n from 0 to ORDER."""
    out = [np.zeros(len(places), np.uint64)]
    for n in range(1, ORDER + 1):
        h = np.full(len(places), n, np.uint64)
        for back in range(n - 1, -1, -1):
            h = (h ^ codes[places - back]) * _FACTOR
            h ^= h >> np.uint64(29)
        out.append(h)
    return out


def learn(texts: list[str]) -> list[Level]:
    """Interpolated Kneser-Ney levels, lowest order first."""
    seen = Counter(w for t in texts for w in _LETTERS(t.lower()))
    words = sorted(seen)
    times = [seen[w] for w in words]
    codes, places = _codes(words)
    weight = np.repeat(times, [len(w) + 1 for w in words])
    grams, before = _hashes(codes, places), _hashes(codes, places - 1)
    levels = []
    for n in range(1, ORDER + 1):
        if n == ORDER:
            gram, first = np.unique(grams[n], return_index=True)
            count = np.bincount(np.searchsorted(gram, grams[n]), weight)
        else:
            # Below the top, an n-gram counts once for each character seen before it.
            _, once = np.unique(grams[n + 1], return_index=True)
            gram, first, count = np.unique(grams[n][once], return_index=True, return_counts=True)
            first = once[first]
        context = before[n - 1][first]
        contexts, of = np.unique(context, return_inverse=True)
        total, kinds = np.bincount(of, count), np.bincount(of)
        ones, twos = (count == 1).sum(), (count == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        levels.append(Level(gram, (count - discount) / total[of], contexts, discount * kinds / total))
    return levels


class Table:
    """Sorted keys with one value for each language, so that one search serves all of them."""

    def __init__(self, keys: list[np.ndarray], values: list[np.ndarray], other: float):
        self.keys = np.unique(np.concatenate(keys))
        self.values = np.full((len(self.keys) + 1, len(keys)), other, np.float32)  # the last row is for unknown keys
        for k, (own, value) in enumerate(zip(keys, values, strict=True)):
            self.values[np.searchsorted(self.keys, own), k] = value

    def find(self, wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, wanted)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
        return self.values[np.where(known, at, len(self.keys))]


def merged(models: list[list[Level]]) -> list[tuple[Table, Table]]:
    """For each order the shares of n-grams and the rests of contexts in all languages."""
    return [
        (Table([x.grams for x in own], [x.shares for x in own], 0), Table([x.contexts for x in own], [x.rest for x in own], 1))
        for own in zip(*models, strict=True)
    ]


def bits(tables: list[tuple[Table, Table]], codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Bits that each language (column) needs for each scored character."""
    grams, before = _hashes(codes, places), _hashes(codes, places - 1)
    p = np.full((len(places), 1), 1 / _CHARACTERS, np.float32)
    for n, (shares, rests) in enumerate(tables, 1):
        p = shares.find(grams[n]) + rests.find(before[n - 1]) * p
    return -np.log2(p)


@dataclass
class Models:
    """Models by language, and per language how a text of it usually scores: mean bits, and the most above it."""

    languages: list[str]
    levels: list[list[Level]]
    mean: np.ndarray
    excess: np.ndarray


class Scorer:
    """Bits of texts under every model, with remembered words."""

    def __init__(self, models: list[list[Level]]):
        self.languages = len(models)
        self.tables = merged(models)
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.scores = np.zeros((0, self.languages + 1), np.float32)

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """Per text its bits under each model; in the last column the number of characters scored."""
        parts = [self._totals(texts[i : i + TOGETHER]) for i in range(0, len(texts), TOGETHER)]
        return np.concatenate([np.zeros((0, self.languages + 1)), *parts])

    def _totals(self, texts: list[str | None]) -> np.ndarray:
        words = [(t or "").split() for t in texts]
        new = list({w for line in words for w in line if w not in self.row})
        if len(self.scores) + len(new) > CACHE:
            self.forget()
            new = list({w for line in words for w in line})
        self.row.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
        self.scores = np.concatenate((self.scores, *(self._score(new[i : i + NEW]) for i in range(0, len(new), NEW))))
        out = np.zeros((len(texts), self.languages + 1))
        for i, line in enumerate(words):
            out[i] = self.scores[np.fromiter(map(self.row.__getitem__, line), np.int64, len(line))].sum(0, np.float64)
        for word in new:
            if len(word) > LONGEST:
                del self.row[word]
        return out

    def _score(self, words: list[str]) -> np.ndarray:
        parts = [_LETTERS(w.lower()) for w in words]
        out = np.zeros((len(words), self.languages + 1), np.float32)
        codes, places = _codes([p for line in parts for p in line])
        if len(places) and self.languages:
            word = np.repeat(np.arange(len(words)), [sum(len(p) + 1 for p in line) for line in parts])
            for i in range(0, len(places), PLACES):
                each, own = bits(self.tables, codes, places[i : i + PLACES]), word[i : i + PLACES]
                for k in range(self.languages):
                    out[:, k] += np.bincount(own, each[:, k], len(words))
            out[:, -1] = np.bincount(word, minlength=len(words))
        return out


def _trust(n: np.ndarray | int) -> np.ndarray:
    """Short texts stray further from the mean."""
    return np.sqrt(np.minimum(n, LONG))


def fit(labelled: DataFrame, sample: int = SAMPLE, length: int = SAMPLE_LENGTH, quantile: float = 0.99, slack: float = 3.0) -> Models:
    """Models of every language in ``labelled(doc_id, text, lang)``.

    At most about ``sample`` texts of each language are used, chosen by a hash of
    ``doc_id``, and of each its first ``length`` characters; a fifth of them only sets the limit of rejection: ``slack`` times the
    ``quantile`` of how far their bits lie above the mean, or LEAST_EXCESS. Rows with nulls and texts
    without letters are passed over.
    """
    usable = labelled.select("doc_id", F.col("lang").cast("string").alias("lang"), F.substring(F.col("text").cast("string"), 1, length).alias("text"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))  # one row per language
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = usable.join(F.broadcast(counts), "lang").where(draw * F.col("n") < sample).select("lang", "text", F.xxhash64("doc_id", F.lit(1)).alias("draw"))

    def learned(texts: pd.DataFrame) -> pd.DataFrame:
        """The arrays of one language's model, and its held back texts."""
        texts = texts.sort_values(["draw", "text"])
        held = len(texts) // 5
        levels = learn(texts["text"].iloc[held:].tolist())
        rows = [(i, *(a.tobytes() for a in (x.grams, x.shares, x.contexts, x.rest)), None) for i, x in enumerate(levels)]
        rows += [(-1, None, None, None, None, t) for t in texts["text"].iloc[: max(held, 1)]]
        out = pd.DataFrame(rows, columns=["level", "grams", "shares", "contexts", "rest", "text"])
        return out.assign(lang=texts["lang"].iloc[0])

    schema = "lang string, level int, grams binary, shares binary, contexts binary, rest binary, text string"
    rows = drawn.groupBy("lang").applyInPandas(learned, schema).toPandas()
    languages = sorted(rows["lang"].unique())
    models = []
    for lang in languages:
        own = rows[(rows["lang"] == lang) & (rows["level"] >= 0)].sort_values("level")
        kinds = (("grams", np.uint64), ("shares", np.float64), ("contexts", np.uint64), ("rest", np.float64))
        models.append([Level(*(np.frombuffer(r[c], kind) for c, kind in kinds)) for _, r in own.iterrows()])
    mean, excess = np.zeros(len(languages)), np.zeros(len(languages))
    scorer = Scorer(models)
    for k, lang in enumerate(languages):
        totals = scorer.totals(rows[(rows["lang"] == lang) & (rows["level"] < 0)]["text"].tolist())
        per_letter = totals[:, k] / totals[:, -1]
        mean[k] = np.median(per_letter)
        spread = np.quantile((per_letter - mean[k]) * _trust(totals[:, -1]), quantile)
        excess[k] = max(LEAST_EXCESS * _trust(LONG), slack * spread)
    return Models(languages, models, mean, excess)


def predict(docs: DataFrame, models: Models) -> DataFrame:
    """``(doc_id, lang_pred, score, bits_per_letter, rejected)`` for every row of ``docs(doc_id, text)``.

    ``lang_pred`` is the language with the fewest bits per letter, the first by name
    among equals; ``score`` its probability among the languages. Null texts, texts
    without letters, and all texts where no language was learned get ``und``, score 0,
    and are rejected. Repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = ["doc_id", "lang_pred", "score", "bits_per_letter", "rejected"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        scorer, languages = Scorer(models.levels), np.array([*models.languages, UNKNOWN], object)
        for batch in batches:
            totals = scorer.totals(batch.column("text").to_pylist())
            letters, total = totals[:, -1], totals[:, :-1]
            if not total.shape[1]:
                total, letters = np.zeros((len(total), 1)), np.zeros(len(total))
            best, known = total.argmin(1), letters > 0
            least = total.min(1)
            score = np.where(known, 1 / np.exp2(-np.minimum(total - least[:, None], 1000)).sum(1), 0)
            per_letter = least / np.maximum(letters, 1)
            limit = (models.mean[best] + models.excess[best] / np.maximum(_trust(letters), 1)) if models.languages else 0
            columns = [
                batch.column("doc_id"),
                pa.array(languages[np.where(known, best, -1)], pa.string()),
                pa.array(score),
                pa.array(per_letter),
                pa.array(~known | (per_letter > limit)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double, bits_per_letter double, rejected boolean")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a folder; a fifth of them, marked ``held_out``, is never learned from."""
    docs = documents(spark, folder)
    models = fit(docs.where(~_held_out()))
    return predict(docs, models).withColumn("held_out", _held_out())


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that no learned language explains: no letters, or far too many bits per letter.

    Learns from the labelled rows of ``docs`` itself. Each row is judged by its own
    text, also where its ``doc_id`` is null or repeats.
    """
    key = row_key(F.col("text").cast("string"))
    rejected = predict(docs.select(key.alias("doc_id"), "text"), fit(docs)).where("rejected")
    return keep_rows(docs, key, rejected.select(F.col("doc_id").alias("row_key")).distinct().withColumn("kept", F.lit(False)))

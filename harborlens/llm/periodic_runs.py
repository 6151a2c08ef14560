"""Stretches of a text that repeat themselves with a fixed period, such as looping or pasted passages.

A run is a stretch of words in which words a period apart are equal, at least two
periods and ``LEAST`` words long, and as long as it can be. Its words, and words one
period on, stand in equal stretches of ``WINDOW`` words, so only repeated windows are
looked into. There the word ids are compressed by Re-Pair into a binary grammar. A run
lies across the middle of some rule's text: the runs across each rule's middle are
computed once, carried to every place the rule stands for, and merged to maximal ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Least words of a run; as many words as half of that match one period on.
LEAST = 12
WINDOW = LEAST // 2
# Bytes of text whose words are numbered together; one long text may exceed it.
TOGETHER = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Numbers(dict):
    """Each new word gets the next number."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def repeated_stretches(ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches whose every word stands in a window that its text repeats; texts end at ``ends``."""
    n = len(ids) - WINDOW + 1
    if n <= 0:
        return
    text = np.searchsorted(ends, np.arange(len(ids)), "right")
    h = text[:n].astype(np.uint64)
    for i in range(WINDOW):
        h = (h ^ ids[i : i + n].astype(np.uint64)) * _FACTOR
        h ^= h >> np.uint64(29)
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    order = whole[np.argsort(h[whole])]
    equal = h[order[1:]] == h[order[:-1]]
    steps = np.zeros(len(ids) + 1, np.int64)
    starts = np.unique(np.concatenate((order[1:][equal], order[:-1][equal])))
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    covered = np.cumsum(steps)[:-1] > 0
    change = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False]))))
    for first, last in change.reshape(-1, 2).tolist():
        # Neighbouring texts may touch.
        inner = ends[(ends > first) & (ends < last)].tolist() if text[first] != text[last - 1] else []
        for a, b in zip([first, *inner], [*inner, last]):
            if b - a >= LEAST:
                yield a, b


def grammar(symbols: list[int]) -> tuple[int, dict[int, tuple[int, int]]]:
    """Re-Pair: the start symbol and the rules (symbol to its two halves) that spell ``symbols``.

    Pairs at least half as frequent as the most frequent one are replaced in one pass
    from left to right. What remains without a repeated pair is joined two by two, so
    the rules stay balanced.
    """
    rules: dict[int, tuple[int, int]] = {}
    names: dict[tuple[int, int], int] = {}
    fresh = max(symbols) + 1

    def replace(chosen) -> list[int]:
        out, i, last = [], 0, len(symbols) - 1
        while i < last:
            pair = (symbols[i], symbols[i + 1])
            if chosen is None or pair in chosen:
                if pair not in names:
                    names[pair] = fresh + len(names)
                    rules[names[pair]] = pair
                out.append(names[pair])
                i += 2
            else:
                out.append(pair[0])
                i += 1
        return out + symbols[i:]

    while len(symbols) > 1:
        times = Counter(zip(symbols, symbols[1:]))
        most = max(times.values())
        symbols = replace({p for p, n in times.items() if n >= max(2, most / 2)} if most > 1 else None)
    return symbols[0], rules


def _matches(s: list[int]) -> list[int]:
    """For each place of ``s``, how many symbols from there on equal the first ones."""
    n = len(s)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _runs_to_the_right(s: list[int], middle: int) -> Iterator[Run]:
    """``(first, end, period)`` of the runs across ``middle`` with a whole period after it."""
    before, after = s[:middle][::-1], s[middle:]
    ahead = [*_matches(after), 0]
    back = _matches([*before, -1, *s[::-1]])
    for period in range(1, len(after) + 1):
        left, right = back[len(s) + 1 - period], ahead[period]
        if left and left + right >= max(period, LEAST - period):
            yield middle - left, middle + period + right, period


def runs_across(s: list[int], middle: int) -> list[Run]:
    """All runs within ``s`` that lie across ``middle``, each with its least period."""
    found: dict[tuple[int, int], int] = {}
    n = len(s)
    mirrored = ((n - end, n - first, period) for first, end, period in _runs_to_the_right(s[::-1], n - middle))
    for first, end, period in (*_runs_to_the_right(s, middle), *mirrored):
        found[first, end] = min(period, found.get((first, end), period))
    return [(*place, period) for place, period in found.items()]


def find_runs(symbols: list[int]) -> list[Run]:
    """All runs of ``symbols`` as ``(start, length, period)``, by start and period."""
    if len(symbols) < LEAST:
        return []
    start, rules = grammar(symbols)
    size: dict[int, int] = {}
    for name, (a, b) in rules.items():
        size[name] = size.get(a, 1) + size.get(b, 1)
    places: dict[int, list[int]] = {start: [0]}
    found: dict[int, set[tuple[int, int]]] = {}
    # Later rules contain earlier ones, so each rule's places are complete when it is reached.
    for name in reversed(rules):
        if size[name] < LEAST:
            continue
        a, b = rules[name]
        at, half = places.pop(name), size.get(a, 1)
        places.setdefault(a, []).extend(at)
        places.setdefault(b, []).extend([i + half for i in at])
        for first, end, period in runs_across(symbols[at[0] : at[0] + size[name]], half):
            found.setdefault(period, set()).update((i + first, i + end) for i in at)
    least: dict[tuple[int, int], int] = {}
    for period in sorted(found):
        reach = 0
        for first, end in sorted(found[period], key=lambda r: (r[0], -r[1])):
            if end > reach:
                reach = end
                least.setdefault((first, end), period)
    return sorted(((first, end - first, period) for (first, end), period in least.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that a run contains after its first period."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def _runs_of(texts: list[bytes]) -> Iterator[tuple[list[Run], bytes]]:
    """Runs and collapsed text of each of ``texts``."""
    numbers = _Numbers()
    words = [text.split() for text in texts]
    ids = np.fromiter((numbers[w] for line in words for w in line), np.int64, sum(map(len, words)))
    ends = np.cumsum([len(line) for line in words])
    runs: dict[int, list[Run]] = {}
    for a, b in repeated_stretches(ids, ends):
        text = int(np.searchsorted(ends, a, "right"))
        offset = a - int(ends[text]) + len(words[text])
        runs.setdefault(text, []).extend((s + offset, n, p) for s, n, p in find_runs(ids[a:b].tolist()))
    for i, line in enumerate(words):
        own = runs.get(i, [])
        yield own, b" ".join(without_repeats(line, own))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of each run, by
    start and period. ``collapsed`` is the text with one period of each run, its words
    joined by one space. Words are separated by ASCII white space. Null and empty texts
    have no runs and an empty ``collapsed``; repeated rows are searched each; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            sizes = np.cumsum([0, *(len(t.as_py() or b"") for t in texts)]) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                found = list(_runs_of([t or b"" for t in texts.slice(a, b - a).to_pylist()]))
                runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own, _ in found]
                collapsed = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
                columns = [batch.column("doc_id").slice(a, b - a), pa.array(runs, _RUNS), collapsed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def _lines(runs: Column) -> Column:
    """Each run as a line ``start,length,period``."""
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")


def run_report(found: DataFrame) -> DataFrame:
    """Per document of :func:`periodic_runs`: number of runs, the longest one, and digests of runs and collapsed text.

    Of equally long runs the first counts, then the one with the least period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("n"), r.start.alias("start"), r.period.alias("period"))))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.start.alias("start"),
        (-longest.n).alias("length"),
        longest.period.alias("period"),
        F.floor(-longest.n * 1000 / longest.period).cast("long").alias("exponent_milli"),
        F.sha2(_lines(F.col("runs")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

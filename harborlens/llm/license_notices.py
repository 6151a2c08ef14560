"""Search for short licence notices, also misspelt ones.

A text becomes its words joined by single blanks. A notice may be written with up
to ``k`` edits. Cut into ``k + 1`` pieces, at least one piece is then unharmed
(pigeonhole principle), so exact finds of the pieces give all candidates. Around
each, the regex library's fuzzy matching decides, and reports place and edits.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborlens.llm.storage import documents


@dataclass(frozen=True)
class Notice:
    """``certain`` words name the licence itself: a match with edits in them doesn't count."""

    words: str
    label: str
    edits: int
    certain: tuple[str, ...]


# Phrases that the report counts by themselves.
PHRASES = (
    Notice("under the mit license", "mit", 2, ("mit",)),
    Notice("apache license version 2", "apache-2", 2, ("apache", "2")),
    Notice("cc by nc", "cc-by-nc", 0, ("cc", "by", "nc")),
)
# Other short notices of common licences, as their publishers word them.
NOTICES = (
    *PHRASES,
    Notice("the mit license mit", "mit", 1, ("mit",)),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 4, ()),
    Notice("http www apache org licenses license 2 0", "apache-2", 2, ("apache", "2")),
    Notice("gnu general public license version 2", "gpl-2", 3, ("gnu", "general", "2")),
    Notice("gnu general public license version 3", "gpl-3", 3, ("gnu", "general", "3")),
    Notice("gnu lesser general public license version 2 1", "lgpl-2.1", 3, ("gnu", "lesser", "2", "1")),
    Notice("gnu lesser general public license version 3", "lgpl-3", 3, ("gnu", "lesser", "3")),
    Notice("gnu affero general public license version 3", "agpl-3", 3, ("gnu", "affero", "3")),
    Notice("mozilla public license version 2", "mpl-2", 3, ("mozilla", "2")),
    Notice("eclipse public license version 2", "epl-2", 3, ("eclipse", "2")),
    Notice("boost software license version 1", "bsl-1", 3, ("boost", "1")),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 4, ()),
    Notice("3 clause bsd license", "bsd-3", 1, ("3", "bsd")),
    Notice("bsd 3 clause license", "bsd-3", 1, ("3", "bsd")),
    Notice("2 clause bsd license", "bsd-2", 1, ("2", "bsd")),
    Notice("bsd 2 clause license", "bsd-2", 1, ("2", "bsd")),
    Notice("under the isc license", "isc", 2, ("isc",)),
    Notice("cc by sa", "cc-by-sa", 0, ("cc", "by", "sa")),
    Notice("cc by nd", "cc-by-nd", 0, ("cc", "by", "nd")),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 3, ()),
    Notice("creative commons attribution sharealike", "cc-by-sa", 3, ()),
    Notice("creative commons attribution 4 0", "cc-by", 2, ("4", "0")),
)
SPANS = "array<struct<label:string,first_word:long,n_words:long,edits:int,found:string>>"

# ASCII letters as lower case, digits and all other bytes above ASCII stay; the rest separates words.
_KEPT = bytes(ord(chr(b).lower()) if b > 127 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(128)) + bytes(range(128, 256))


class Search:
    """Finds one notice in a line of words that has a blank at both ends."""

    def __init__(self, notice: Notice):
        self.notice = notice
        n, pieces = len(notice.words), notice.edits + 1
        cuts = [n * i // pieces for i in range(pieces + 1)]
        self.seeds = [(notice.words[a:b], a) for a, b in zip(cuts, cuts[1:])]
        self.match = regex.compile(f"(?b)(?<= )(?:{regex.escape(notice.words)}){{e<={notice.edits}}}(?= )").search

    def spans(self, line: str) -> list[tuple[int, int, int]]:
        """``(start, end, edits)`` of all places, in order; they don't overlap."""
        found: list[tuple[int, int, int]] = []
        k, n = self.notice.edits, len(self.notice.words)
        for start in sorted({at - offset for seed, offset in self.seeds for at in _finds(line, seed)}):
            if found and start < found[-1][1]:
                continue
            m = self.match(line, max(0, start - k), start + n + 2 * k + 1)
            if m and set(self.notice.certain) <= set(m[0].split()) and not (found and m.start() < found[-1][1]):
                found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
        return found


def _finds(line: str, seed: str) -> Iterator[int]:
    at = line.find(seed)
    while at >= 0:
        yield at
        at = line.find(seed, at + 1)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, A-Z as a-z: runs of ASCII letters, digits and anything beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_KEPT).split()


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``(doc_id, n_words, notices)`` for every row of ``docs(doc_id, text)``.

    ``notices`` lists every place in order: label, number of the first word (from 0),
    number of words, edits, and the words found. Null and empty texts have no words.
    Repeated rows are searched each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(n) for n in notices]
        for batch in batches:
            counts, places = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                line = f" {b' '.join(words).decode('utf-8', 'replace')} "
                spans = sorted((*span, s.notice.label) for s in searches for span in s.spans(line))
                counts.append(len(words))
                row, at, word = [], 0, -1
                for start, end, edits, label in spans:
                    word += line.count(" ", at, start)
                    at = start
                    found = line[start:end]
                    row.append({"label": label, "first_word": word, "n_words": len(found.split()), "edits": edits, "found": found})
                places.append(row)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places, _SPANS)], ["doc_id", "n_words", "notices"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id long, n_words long, notices {SPANS}")


_SPANS = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32()), ("found", pa.string())])
)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices per document: exact places of PHRASES with their labels, all labels found, and a score.

    The score is 1 for a document with an exact notice, less with edits, and 0 without any.
    """
    found = find_notices(documents(spark, folder))
    exact = F.filter("notices", lambda n: (n.edits == 0) & n.found.isin([p.words for p in PHRASES]))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda n: n.label))), ",")

    closest = F.array_max(F.transform("notices", lambda n: 1 - n.edits / F.length(n.found)))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda n: n.first_word)).alias("first_word"),
        F.array_max(F.transform(exact, lambda n: n.first_word)).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(closest, F.lit(0.0)).alias("score"),
        "notices",
    )

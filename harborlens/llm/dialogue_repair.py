"""Repair of conversations whose turns are damaged, at the least number of edits.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Each turn has a role (``s``, ``u``, ``a`` or another
initial) and at most one fault, so a conversation is a string over nine symbols.
The symbols of many conversations are compressed by Re-Pair: the most frequent pair
becomes a rule, again and again. Each symbol has a transfer matrix: for each state
before and after it (nothing yet, after system, after user, after assistant) the
cheapest edits, as a cost and a rope of their initials. A rule's matrix is the
min-plus product of its two halves, computed once and used by all conversations that
contain it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
CHANGE, DELETE = 3, 4
# Edits of a long conversation are given out once this many turns wait for them.
PENDING = 4096
# No state is worth keeping that costs more than the cheapest one by this much: two
# inserted turns and a deleted one turn any state into any other.
SPREAD = 2 * CHANGE + DELETE
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# State after a user turn or an assistant turn, whichever may come next.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Symbols: initial of the role, in upper case for a truncated text; other roles; a turn that must go.
OTHER, DROP = "x", "-"
_RULES = range(0x4E00, 0xD800)

Rope = str | tuple
Entry = tuple[int, Rope] | None
EDITS = "conv_id long, place long, edit string, turn long, was string, fault string, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def spell(rope: Rope) -> str:
    """The text of a rope, whose inner nodes are pairs."""
    out, waiting = [], [rope]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            out.append(node)
        else:
            waiting += (node[1], node[0])
    return "".join(out)


def _better(a: Entry, b: Entry) -> Entry:
    """The cheaper of two entries; of equal ones that with the least text.

    Equally dear edits of the same turns never start one another, as a longer one has
    further inserted turns. So the order also holds after more edits follow.
    """
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return a if spell(a[1]) <= spell(b[1]) else b


def _product(row: list[Entry], matrix: list[list[Entry]]) -> list[Entry]:
    out: list[Entry] = [None] * 4
    for before, (left, steps) in enumerate(zip(row, matrix, strict=True)):
        if left is not None:
            for after, right in enumerate(matrix[before]):
                if right is not None:
                    out[after] = _better(out[after], (left[0] + right[0], (left[1], right[1])))
    return out


def _turn_matrix(symbol: str) -> list[list[Entry]]:
    """Cheapest edits around one turn: turns inserted before it, then keeping, changing or deleting it."""
    extra = CHANGE if symbol.isupper() else 0
    role = symbol.lower()
    matrix = []
    for start in STATES:
        row: list[Entry] = [None] * 4
        state, cost, inserted = start, 0, ""
        for _ in range(3):
            row[state] = _better(row[state], (cost + DELETE, inserted + "D"))
            if symbol != DROP:
                after = NEXT[state]
                row[after] = _better(row[after], (cost + extra + CHANGE, inserted + "R"))
                if role == "s" and state == NOTHING:
                    row[SYSTEM] = _better(row[SYSTEM], (cost + extra, inserted + "K"))
                if role == ("a" if state == USER else "u"):
                    row[after] = _better(row[after], (cost + extra, inserted + "K"))
            state, cost, inserted = NEXT[state], cost + CHANGE, inserted + "I"
        matrix.append(row)
    return matrix


class Grammar:
    """Rules over turn symbols with their transfer matrices, kept for all conversations that a worker sees."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.matrices = {s: _turn_matrix(s) for s in "suaSUA" + OTHER + OTHER.upper() + DROP}
        self.rules: dict[str, str] = {}

    def compress(self, lines: list[str]) -> list[str]:
        """``lines`` with every pair of symbols that occurs twice in them replaced by a rule, most frequent first."""
        if len(self.rules) > len(_RULES) // 2:
            self.forget()
        distinct = list(dict.fromkeys(lines))
        text = "\n".join(distinct)
        while (pair := _most_frequent_pair(text)) and len(self.rules) < len(_RULES):
            if pair not in self.rules:
                self.rules[pair] = name = chr(_RULES[len(self.rules)])
                self.matrices[name] = [_product(row, self.matrices[pair[1]]) for row in self.matrices[pair[0]]]
            text = text.replace(pair, self.rules[pair])
        short = dict(zip(distinct, text.split("\n"), strict=True))
        return [short[line] for line in lines]


def _most_frequent_pair(text: str) -> str | None:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    inside = (codes[:-1] != ord("\n")) & (codes[1:] != ord("\n"))
    pairs, times = np.unique((codes[:-1] << np.uint64(32) | codes[1:])[inside], return_counts=True)
    if not len(times) or times.max() < 2:
        return None
    best = int(pairs[times.argmax()])
    return chr(best >> 32) + chr(best & 0xFFFFFFFF)


class Conversation:
    """A conversation in work: the cheapest edits up to each state, and the turns that wait for theirs."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.states: list[Entry] = [(0, ""), None, None, None]
        self.turns: list[tuple] = []
        self.place, self.role = 0, ""

    def extend(self, grammar: Grammar, symbols: str, turns: list[tuple]) -> Iterator[tuple]:
        for s in symbols:
            self.states = _product(self.states, grammar.matrices[s])
        self.turns += turns
        if len(self.turns) >= PENDING:
            yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        """Give out the edits that all states worth keeping share."""
        least = min(e[0] for e in self.states if e)
        kept = [(e[0] - least, spell(e[1])) if e and e[0] <= least + SPREAD else None for e in self.states]
        shared = commonprefix([e[1] for e in kept if e])
        self.states = [(e[0], e[1][len(shared) :]) if e else None for e in kept]
        yield from self._edited(shared)

    def finish(self) -> Iterator[tuple]:
        """The remaining edits, closed by inserted turns where a pair is incomplete."""
        best = None
        for state, entry in enumerate(self.states):
            if entry:
                missing = {SYSTEM: 2, USER: 1}.get(state, 0)
                best = _better(best, (entry[0] + missing * CHANGE, (entry[1], "I" * missing)))
        yield from self._edited(spell(best[1]))

    def _edited(self, edits: str) -> Iterator[tuple]:
        waiting = iter(self.turns)
        for edit in edits:
            turn, was, text, fault = (None, None, "", None) if edit == "I" else next(waiting)
            if edit == "D":
                role = text = None
            elif edit == "K":
                role = was
            else:
                role = "assistant" if self.role[:1] == "u" else "user"
            self.role = self.role if role is None else role
            yield self.conv_id, self.place, edit, turn, was, fault, role, text
            self.place += 1
        self.turns = list(waiting)


def _symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return DROP
    initial = role[:1] if role[:1] in ("s", "u", "a") else OTHER
    return initial.upper() if fault else initial


def _stretches(ids: list) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches of equal neighbours."""
    first = 0
    for i in range(1, len(ids) + 1):
        if i == len(ids) or ids[i] != ids[first]:
            yield first, i
            first = i


def _as_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    full: list[tuple] = []
    for row in rows:
        full.append(row)
        if len(full) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*full), schema.types)], schema=schema)
            full = []
    if full:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*full), schema.types)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _fault(repeated: Column) -> Column:
    """A turn's first fault: no text, a role and text seen before, or a text that stops without ``.``, ``!`` or ``?``."""
    words = F.rtrim("text", F.lit(BLANKS))
    return (
        F.when(words == "", "blank")
        .when(repeated, "duplicate")
        .when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated")
    )


def repair_dialogues(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns(conv_id, turn, role, text)`` sound, in order.

    Turns are taken by ``turn``, nulls first; of equal ones by role and text. A null role
    or text counts as one space. One row per edit: ``edit`` is ``K`` (keep), ``R`` (other
    role), ``D`` (delete) or ``I`` (insert an empty turn); ``place`` numbers them;
    ``turn``, ``was`` and ``fault`` (``blank``, ``duplicate``, ``truncated``) describe the
    turn as it came, ``role`` and ``text`` the repaired one, null where it is deleted.
    ``I`` and ``R`` cost 3, ``D`` 4; blank and repeated turns must go, and a truncated one
    that stays costs 3 more. Of equally cheap edits the least initials are taken.

    Each conversation's rows come together and in order. One task reads a conversation as
    a stream and holds only the turns whose edits are still open, so its length has no
    bound. Other columns are ignored; an empty table gives no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    # Rows are dealt by conversation once; finding repeated turns uses the same partitioning.
    rows = rows.repartition("conv_id")
    seen = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("_nth", F.row_number().over(seen))
    rows = rows.withColumn("fault", _fault(F.col("_nth") > 1))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("_nth")]
    return rows.sortWithinPartitions(*order).drop("_nth").mapInArrow(_repair, EDITS)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits() -> Iterator[tuple]:
        grammar, current = Grammar(), None
        for batch in batches:
            ids, turn, role, text, fault = (column.to_pylist() for column in batch.columns)
            symbols = "".join(map(_symbol, role, fault))
            stretches = list(_stretches(ids))
            short = grammar.compress([symbols[a:b] for a, b in stretches])
            rows = list(zip(turn, role, text, fault, strict=True))
            for (a, b), line in zip(stretches, short, strict=True):
                if current is None or current.conv_id != ids[a]:
                    if current:
                        yield from current.finish()
                    current = Conversation(ids[a])
                yield from current.extend(grammar, line, rows[a:b])
        if current:
            yield from current.finish()

    return _as_batches(edits(), _schema(EDITS))


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation of :func:`repair_dialogues`: faults found, cost and initials of the edits, digest of the result.

    ``gaps`` counts missing turn numbers between the first and the last; ``illegal`` the
    neighbours whose roles may not follow each other; ``repaired_sha256`` covers the lines
    ``role:text``. Reads ``edits`` as they come from the repair, before any other shuffle.
    """
    return edits.mapInArrow(_report, REPORT)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations() -> Iterator[tuple]:
        facts = None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if facts is None or row[1] == 0:
                    if facts:
                        yield facts.row()
                    facts = _Facts(row[0])
                facts.add(*row[2:])
        if facts:
            yield facts.row()

    return _as_batches(conversations(), _schema(REPORT))


class _Facts:
    """Running counts and digest of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.audit = conv_id, []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.initial = None
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, edit: str, turn: int | None, was: str | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": CHANGE, "I": CHANGE, "D": DELETE}[edit]
        if edit != "I":
            if fault:
                self.counts[fault] += 1
                self.cost += CHANGE if fault == "truncated" and edit != "D" else 0
            if self.initial is not None:
                self.illegal += self.initial + was[:1] not in ("su", "ua", "au")
            self.initial = was[:1]
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.turns += 1
        if role is not None:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        faults = self.counts["blank"], self.counts["duplicate"], self.counts["truncated"]
        return self.conv_id, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()

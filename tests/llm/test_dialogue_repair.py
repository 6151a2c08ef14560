"""Repaired conversations against a search over all edits."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from harborlens.llm import dialogue_repair
from harborlens.llm.dialogue_repair import DROP, Conversation, Grammar, repair_dialogues, repair_report

COST = {"K": 0, "R": 3, "I": 3, "D": 4}
TURNS = "conv_id long, turn long, role string, text string, fault int, place string"


def cheapest_edits(symbols):
    """The least (cost, initials) over all ways to edit a few turns, each after at most two inserted ones."""
    best = (10**9, "")
    for edits in product(*["D" if s == DROP else "KRD" for s in symbols]):
        for inserted in product(range(3), repeat=len(symbols) + 1):
            if sum(inserted) > 3:
                continue
            roles, audit = "", ""
            for s, e, n in zip([*symbols, ""], [*edits, ""], inserted):
                audit += "I" * n + e
                roles += "." * n + {"K": s.lower(), "R": ".", "D": "", "": ""}[e]
            cost = sum(map(COST.__getitem__, audit)) + sum(3 for s, e in zip(symbols, edits) if s.isupper() and e != "D")
            if (cost, audit) < best and sound(roles):
                best = (cost, audit)
    return best


def sound(roles):
    ways = product(*["ua" if r == "." else r for r in roles])
    return any(re.fullmatch("(s?(ua)+)?", "".join(way)) for way in ways)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="suaSUAxX-", max_size=4), min_size=1, max_size=5))
def test_edits_cost_least_and_are_the_first_of_equals(lines):
    grammar = Grammar()
    for symbols, line in zip(lines, grammar.compress(lines), strict=True):
        turns = [(i, {"x": "tool"}.get(s.lower(), s.lower()), "t", "truncated" if s.isupper() else None) for i, s in enumerate(symbols)]
        conversation = Conversation(1)
        edits = [*conversation.extend(grammar, line, turns), *conversation.finish()]
        audit = "".join(e[2] for e in edits)
        cost = sum(map(COST.__getitem__, audit)) + sum(3 for e in edits if e[5] and e[2] != "D")
        assert (cost, audit) == cheapest_edits(symbols)


@pytest.mark.parametrize("pending", [2, 4096])
def test_turns_come_out_repaired(spark, pending, monkeypatch):
    """Turns made up for the test: a missing question, a repeat, a cut sentence, nulls, and a long dialogue."""
    monkeypatch.setattr(dialogue_repair, "PENDING", pending)
    long = [(5, i, ("user", "assistant")[i % 2], f"t{i}.") for i in range(101)]
    rows = [
        (1, 2, "user", "And now?"), (1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello!"), (1, 3, "assistant", "Done."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "It is the"),
        (3, None, None, None), (3, 1, "tool", " "),
        (None, 1, "user", "Why?"), (None, 2, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows + long], TURNS)
    edits = repair_dialogues(turns)
    found = {}
    for e in edits.collect():
        found.setdefault(e.conv_id, []).append((e.place, e.edit, e.role, e.text))
    assert found[1] == [(0, "K", "system", "Be kind."), (1, "I", "user", ""), (2, "K", "assistant", "Hello!"), (3, "K", "user", "And now?"), (4, "K", "assistant", "Done.")]
    assert found[2] == [(0, "K", "user", "Hi."), (1, "D", None, None), (2, "K", "assistant", "It is the")]
    assert [e[1] for e in found[3]] == ["D", "D"]
    assert [e[1] for e in found[5]] == ["K"] * 101 + ["I"]
    report = {r.conv_id: tuple(r)[1:8] for r in repair_report(edits).collect()}
    assert report[1] == (0, 0, 0, 0, 1, 3, "KIKKK")
    assert report[2] == (3, 0, 1, 1, 1, 7, "KDK")
    assert report[3] == (0, 2, 0, 0, 1, 8, "DD")
    assert report[None][-1] == "KK"
    assert repair_report(repair_dialogues(turns.limit(0))).collect() == []

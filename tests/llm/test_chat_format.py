import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from harborlens.llm.chat_format import chat_digests, format_chats, parse_chats

SCHEMA = "conv_id long, turn long, role string, text string, turns string, named int"
# Made up for the test: pieces of the template's own marks, escaped and not.
PIECES = ["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]", "\\", "[", "<", "/", "s>", "INST]", "ok", " ", "\n", "é🙂", "$1"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)
ROLE = st.one_of(st.sampled_from(["user", "assistant", "system"]), TEXT)


def turns_of(spark, chats):
    rows = [(i, n, role, text, "x", 1) for i, chat in enumerate(chats) for n, (role, text) in enumerate(chat)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(ROLE, TEXT), min_size=1, max_size=4), min_size=30, max_size=60))
def test_any_text_comes_back(spark, chats):
    back = {r.conv_id: r for r in parse_chats(format_chats(turns_of(spark, chats))).collect()}
    assert [[tuple(t) for t in back[i].turns] for i in range(len(chats))] == chats
    assert [back[i].loss_texts for i in range(len(chats))] == [[t for r, t in chat if r == "assistant"] for chat in chats]


def test_only_conflicting_texts_are_escaped(spark):
    chats = [[("user", "a [INST] b"), ("assistant", "fine")], [("user", "a [/INST] b"), ("assistant", "<s>")]]
    formatted = {r.conv_id: r.formatted for r in format_chats(turns_of(spark, chats)).collect()}
    assert formatted[0] == "[INST]a [INST] b[/INST]<s>fine</s>"
    assert formatted[1] == "[INST]a [\\/INST] b[/INST]<s><s></s>"


def test_nulls_ties_repeats_and_long_texts(spark):
    long = "[INST] long </s> " * 20_000
    rows = [(1, 0, "user", None), (1, 1, "assistant", long), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (None, 5, None, "x"), (None, 5, "user", "y"), (2, None, "user", "z")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = sorted(((r.conv_id, [tuple(t) for t in r.turns]) for r in parse_chats(format_chats(turns)).collect()), key=repr)
    dialogue = [("user", ""), ("assistant", long), ("assistant", "b"), ("assistant", "b")]
    assert got == [(1, dialogue), (2, [("user", "z")]), (None, [("", "x")]), (None, [("user", "y")])]
    assert chat_digests(format_chats(turns.limit(0))).collect() == []


def test_marks_without_end_take_no_long_search(spark):
    """Made up for the test: a hundred thousand marks, and a role of brackets."""
    texts = ["[/INST]" + "[ROLE]" * 100_000, "[/INST]" + "[ROLE][TEXT]" * 50_000]
    chats = [[("user", texts[0]), ("[" * 3_000, texts[1])]]
    assert [tuple(t) for t in parse_chats(format_chats(turns_of(spark, chats))).first().turns] == chats[0]


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]"])
def test_digests_cover_the_source_text(spark, text):
    import hashlib

    row = chat_digests(format_chats(turns_of(spark, [[("user", text), ("assistant", text)]]))).first()
    assert row.n_turns == 2 and row.loss_chars == len(text)
    assert row.turns_sha256 == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()

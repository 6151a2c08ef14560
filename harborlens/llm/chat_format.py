"""Chat transcripts as training text that parses back to exactly the same turns.

Each turn stands between marks that depend on its role:

    user        [INST]text[/INST]
    assistant   <s>text</s>
    any other   [ROLE]role[TEXT]text[/ROLE]

A rendered turn is parsed again at once. Where the parser doesn't return the same
role and text, because the text holds marks, the marks in it are escaped: a
backslash goes behind their first character (and one more where there are some
already), which the parser takes away again. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The marks, less their opening brackets.
_MARKS = r"/?INST\]|/?s>|/?ROLE\]|TEXT\]"
# A turn: its opening mark with the role, if it names one, then its text. Escaped roles and texts hold
# no marks, so a role ends at the next one; searching further would take long where marks abound.
_ROLE = rf"[^\[<]*+(?:[\[<](?!{_MARKS})[^\[<]*+)*+"
_TURN = rf"(?s)(\[INST\]|<s>|\[ROLE\]{_ROLE}\[TEXT\])(.*?)(?:\[/INST\]|</s>|\[/ROLE\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)({_MARKS})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({_MARKS})", "$1$2$3")


def _marked(role: Column, text: Column) -> tuple[Column, Column]:
    """What goes before the text, and the whole turn."""
    other = F.concat(F.lit("[ROLE]"), role, F.lit("[TEXT]"))
    opening = F.when(role == "user", "[INST]").when(role == "assistant", "<s>").otherwise(other)
    closing = F.when(role == "user", "[/INST]").when(role == "assistant", "</s>").otherwise("[/ROLE]")
    return opening, F.concat(opening, text, closing)


def _parsed(text: Column) -> Column:
    """``array<struct<role, text>>``: the turns of a transcript."""

    def part(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(_TURN), F.lit(group))

    def turn(opening: Column, raw: Column) -> Column:
        other = unescaped(F.regexp_replace(opening, r"^\[ROLE\]|\[TEXT\]$", ""))
        role = F.when(opening == "[INST]", "user").when(opening == "<s>", "assistant").otherwise(other)
        return F.struct(role.alias("role"), unescaped(raw).alias("text"))

    return F.zip_with(part(1), part(2), turn)


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` per conversation of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, ties by role and text. ``loss_spans`` are the
    places of assistant texts in ``formatted``, as first character (from 0) and length
    in code points. Null roles and texts count as empty. Turns without a ``conv_id``
    belong to no dialogue: each is a conversation of its own, with a null id. Other
    columns are ignored; an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    _, plain = _marked(F.col("role"), F.col("text"))
    rows = rows.withColumn("read", _parsed(plain))
    same = F.col("read") == F.array(F.struct("role", "text"))
    # One more pass settles it: an escaped text always parses to itself.
    safe = F.when(same, F.col("text")).otherwise(escaped(F.col("text")))
    named = F.when(same, F.col("role")).otherwise(escaped(F.col("role")))
    rows = rows.select("conv_id", F.struct("turn", "role", "text", named.alias("named"), safe.alias("safe")).alias("turn"))

    together = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    chats = together.union(rows.where("conv_id IS NULL").select("conv_id", F.array("turn")))

    def add(done: Column, turn: Column) -> Column:
        opening, whole = _marked(turn.named, turn.safe)
        span = F.struct((done.length + F.char_length(opening)).alias("start"), F.char_length(turn.safe).alias("length"))
        spans = F.when(turn.role == "assistant", F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct((done.length + F.char_length(whole)).alias("length"), spans.alias("spans"))

    none = F.expr("named_struct('length', 0, 'spans', CAST(array() AS array<struct<start:int,length:int>>))")
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: _marked(t.named, t.safe)[1]), "").alias("formatted"),
        F.aggregate("turns", none, add).spans.alias("loss_spans"),
    )


def parse_chats(formatted: DataFrame) -> DataFrame:
    """``(conv_id, turns array<struct<role, text>>, loss_texts array<string>)`` read back from ``format_chats``' output."""
    masked = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s.start + 1, s.length)))
    return formatted.select("conv_id", "formatted", _parsed(F.col("formatted")).alias("turns"), masked.alias("loss_texts"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation the number of its turns, and digests of them and of the text that training counts."""
    line = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return parse_chats(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

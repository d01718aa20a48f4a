"""Conversations as training text: rendered by a template, read back by its
grammar, and escaped only where the text would be misread.

The grammar of a rendered conversation:

    conversation = { turn }
    turn         = "### " role ": " text "</turn>\\n"

The parser cuts at every ``### ``, takes the role up to the first ``: `` and the
text up to the first ``</turn>``.  A control string that belongs to a role or a
text is written with a backslash after its first character (``<\\/turn>``), or one
backslash more than it has there already; the parser takes one away.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

OPENING, AFTER_ROLE, CLOSING, NEW_LINE = "### ", ": ", "</turn>", "\n"


class Turn(NamedTuple):
    role: Column
    text: Column


def _quoted(control: str) -> tuple[str, str]:
    return re.escape(control[0]), re.escape(control[1:])


def _escape(text: Column, control: str) -> Column:
    first, rest = _quoted(control)
    return F.regexp_replace(text, rf"{first}(\\*){rest}", rf"{control[0]}\\$1{control[1:]}")


def unescape(text: Column) -> Column:
    """A role or text as it was before rendering."""
    for control in (OPENING, AFTER_ROLE, CLOSING):
        first, rest = _quoted(control)
        text = F.regexp_replace(text, rf"{first}\\(\\*){rest}", f"{control[0]}$1{control[1:]}")
    return text


def _render(turn: Turn) -> Column:
    return F.concat(F.lit(OPENING), turn.role, F.lit(AFTER_ROLE), turn.text, F.lit(CLOSING + NEW_LINE))


def _pieces(formatted: Column) -> Column:
    """What follows each opening, up to the next."""
    return F.slice(F.split(formatted, re.escape(OPENING)), F.lit(2), F.length(formatted))


def _parse_piece(piece: Column) -> Turn:
    role = F.substring_index(piece, AFTER_ROLE, 1)
    text = F.substr(piece, F.char_length(role) + len(AFTER_ROLE) + 1)
    return Turn(role, F.substring_index(text, CLOSING, 1))


def parse_chat(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    def read(piece: Column) -> Column:
        turn = _parse_piece(piece)
        return F.struct(unescape(turn.role).alias("role"), unescape(turn.text).alias("text"))

    return F.transform(_pieces(formatted), read)


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, without escapes, nothing between."""
    parts = F.transform(F.arrays_zip(_pieces(formatted).alias("piece"), loss.alias("span")),
                        lambda x: unescape(F.substr(x.piece, x.span.start - len(OPENING) + 1, x.span.length)))
    return F.array_join(parts, "")


def format_chats(turns: DataFrame, trained_role: str = "assistant", id_column: str = "conv_id",
                 turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, ``n_turns``, ``formatted`` (the rendered
    text) and ``loss`` (the loss mask).

    ``loss`` has an entry (start, length) for every turn, in characters from the
    turn's own beginning: the text of turns by ``trained_role``, and a length of 0
    for the others.

    Each turn is rendered as it is and parsed.  If other values come back, the
    next control string is escaped in it, and so on until role and text come
    back identical; so most texts stay as they were written.  This happens turn
    by turn, spread over the cluster, before a conversation is put together.  The
    whole conversation is parsed once more, and the job fails if a turn of it
    differs from its source.

    Turns stand in order of ``turn``, null first, then of their rendered text.  A
    null role or text counts as empty, repeated rows are turns of their own, rows
    with a null id form one conversation, and other columns are ignored.  An
    empty table gives an empty result.
    """
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    source, shown = Turn(F.col("role"), F.col("text")), Turn(F.col("shown_role"), F.col("shown_text"))
    rows = rows.withColumns({"shown_role": source.role, "shown_text": source.text})
    for control in (CLOSING, OPENING, AFTER_ROLE):
        back = parse_chat(_render(shown))
        rows = rows.withColumn("same", back == F.array(F.struct(*source))).withColumns({
            "shown_role": F.when(F.col("same"), shown.role).otherwise(_escape(shown.role, control)),
            "shown_text": F.when(F.col("same"), shown.text).otherwise(_escape(shown.text, control))})

    start = F.char_length(shown.role) + len(OPENING + AFTER_ROLE)
    trained = F.when(source.role == trained_role, F.char_length(shown.text)).otherwise(0)
    chats = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", _render(shown).alias("rendered"), F.struct(start.alias("start"), trained.alias("length")).alias("span"),
        F.xxhash64(*source).alias("source")))).alias("turns"))
    chats = chats.select("id", F.array_join("turns.rendered", "").alias("formatted"), F.col("turns.span").alias("loss"),
                         F.col("turns.source").alias("source"))
    back = F.transform(parse_chat(F.col("formatted")), lambda turn: F.xxhash64(turn.role, turn.text))
    checked = F.when(back == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation doesn't read back as it was: "), F.coalesce(F.col("id").cast("string"), F.lit("null")))))
    return chats.select(F.col("id").alias(id_column), F.size("loss").cast("long").alias("n_turns"),
                        checked.alias("formatted"), "loss")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reports what reads back from the result: digests
    of all turns and of the text under the loss mask."""
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return (format_chats(turns)
            .select("conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"),
                    trained_text(F.col("formatted"), F.col("loss")).alias("trained"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))

"""Chat formatting: every conversation reads back as it was."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from growthlens.llm.chat_format import chat_digests, format_chats, parse_chat, trained_text

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, loss int"

# Chat turns made up for the test, out of pieces that the template uses itself.
PIECES = ["### ", "#\\## ", "#", "</turn>", "<\\/turn>", "<\\\\/turn>", "</tur", "\\", ": ", ":\\ ", "\n", " ", "user", "é漢😀", "$1", "n>"]


def made_up_turns() -> list[tuple]:
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "a: b", "### x", "", ":"]),
             "".join(rng.choices(PIECES, k=rng.randint(0, 12))), "x", 1) for c in range(60) for t in range(rng.randint(1, 6))]
    odd = [(100, 2, "assistant", None, None, None), (100, 1, None, "no role", None, None), (100, None, "user", "no turn", None, None),
           (None, 0, "assistant", "no id", None, None), (101, 0, "assistant", "twice", None, None), (101, 0, "assistant", "twice", None, None),
           (102, 0, "assistant", "long " * 50_000, None, None)]
    return rows + odd


def test_any_conversation_reads_back(spark):
    rows = made_up_turns()
    found = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4)).select(
        "conv_id", "n_turns", parse_chat(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("trained"))
    found = {r.conv_id: r for r in found.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, *_ in rows if c == conv))
        assert [tuple(t) for t in row.turns] == [t[2:] for t in turns] and row.n_turns == len(turns)
        assert row.trained == "".join(text for *_, role, text in turns if role == "assistant")


def test_only_conflicting_texts_are_escaped(spark):
    rows = [(1, 0, "user", r"C:\dir # a: b", None, None), (2, 0, "assistant", "ends </turn> here", None, None)]
    found = {r.conv_id: r.formatted for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "### user: C:\\dir # a: b</turn>\n", 2: "### assistant: ends <\\/turn> here</turn>\n"}


def test_without_conversations(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert chat_digests(spark.createDataFrame([], SCHEMA)).isEmpty()

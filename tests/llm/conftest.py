"""Small document tables with the odd rows that every operator must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented rows: nulls in any column, empty and long texts, copies, near
    copies, a repeated row, white space only, and a column named like a result."""
    base = sentence(1, 120)
    rows = [(1, base, "en", "a", "x"), (2, base, "en", "b", None), (3, base + " one more", None, None, "x"),
            (4, None, "de", "a", "x"), (5, "", None, "b", "x"), (6, " \t\n ", "en", "b", "x"), (7, "Two words", "en", "b", "x"),
            (8, "two  WORDS", "en", None, "x"), (None, base, "en", "a", "x"), (9, sentence(2, 30_000), "en", "a", "x"),
            (10, sentence(3, 200) + " " + base + " é漢字 😀", "fr", "a", "x"), (7, "Two words", "en", "b", "x"),
            (11, "!!! ??? 123", None, "a", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "source").checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

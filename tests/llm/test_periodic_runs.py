"""Periodic runs against a direct search of every period."""

from __future__ import annotations

import random

import pyarrow as pa

from growthlens.llm import periodic_runs


def runs_by_search(words: list[str]) -> tuple[list[tuple], str]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q) and end > at:
                found.setdefault((at, end + q), q)
            at = end + 1
    runs = sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_text(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randint(0, 7)):
        part = rng.choices(["a", "b", "é漢", "dd"][:rng.randint(1, 4)], k=rng.randint(1, 9))
        words += (part * rng.randint(1, 9))[:rng.randint(1, 70)]
    return rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t ", "\r\n"]).join(words) + rng.choice(["", " "])


def test_runs_match_a_search_of_every_period():
    rng = random.Random(3)
    for _ in range(150):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 8))]
        found = [column.to_pylist() for column in periodic_runs._work(pa.array(texts))]
        for text, runs, collapsed in zip(texts, *found):
            assert ([tuple(run.values()) for run in runs], collapsed) == runs_by_search(text.split())


def test_odd_documents(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(20, "once " + "go on " * 40_000, "en", "a", "x"), (21, "ha " * 6, "en", "a", None), (22, "ha " * 5, "en", "a", None)], odd_docs.schema))
    found = periodic_runs.periodic_runs(docs).collect()
    expected = sorted((r.doc_id or 0, *map(str, runs_by_search((r.text or "").split()[:60]))) for r in docs.where("length(text) < 500 or text is null").collect())
    short = {r[0] for r in expected}
    assert sorted((r.doc_id or 0, str([tuple(x) for x in r.runs]), r.collapsed) for r in found if (r.doc_id or 0) in short) == expected
    long = next(r for r in found if r.doc_id == 20)
    assert [tuple(x) for x in long.runs] == [(1, 80_000, 2)] and long.collapsed == "once go on"
    assert len(found) == docs.count() and periodic_runs.periodic_runs(no_docs).isEmpty()


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5 + "c " + "d " * 10), (2, "none"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 1, 10, 2, 5000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[3].collapsed_sha256 == rows[3].runs_sha256

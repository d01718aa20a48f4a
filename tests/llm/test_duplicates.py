"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from growthlens.llm import repeats
from growthlens.llm.exact_dedup import drop_exact_copies, exact_copies
from growthlens.llm.near_dedup import near_duplicates
from growthlens.llm.repeats import remove_repeats, repeat_groups, repeated_spans
from tests.llm.conftest import sentence


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_even_if_all_hashes_collide(odd_docs, keep):
    found = exact_copies(odd_docs, keep=keep, content_hash=lambda text: F.lit("same")).collect()
    groups = {}
    for row in odd_docs.collect():
        groups.setdefault(row.text or "", []).append(row.doc_id)
    choose = max if keep == "largest" else min
    expected = sorted((i or 0, choose(x for x in ids if x is not None), len(ids)) for ids in groups.values() for i in ids)
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in found) == expected
    stay = drop_exact_copies(odd_docs, keep=keep)
    assert stay.columns == odd_docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(choose(x for x in ids if x is not None) for ids in groups.values())


def test_near_copies_match_all_pairs(spark):
    texts = {i: sentence(i % 4, 60) for i in range(40)}
    for i in texts:
        words = texts[i].split()
        for k in range(i // 8):
            words[(i * 7 + k * 13) % 60] = f"new{i}x{k}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(58)} for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a, b in combinations(texts, 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert 4 < len(set(component.values())) < 40
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_near_copies_of_odd_rows(odd_docs):
    found = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_duplicates(odd_docs).collect()}
    assert found[2, 116] == (1, False) and found[3, 118] == (1, False) and found[None, 116] == (None, True)
    assert found[4, 0] == (4, True) and found[6, 0] == (6, True)
    assert found[7, 1] == (7, True) and found[8, 1] == (7, False)


def test_repeat_groups_are_maximal_and_complete():
    found = {(size, frozenset(zip(s.tolist(), p.tolist())))
             for size, s, p in repeat_groups([b"xabcabcdy", b"zabcdw", b"abcd"], 3)}
    assert found == {(4, frozenset({(0, 4), (1, 1), (2, 0)})), (3, frozenset({(0, 1), (0, 4), (1, 1), (2, 0)}))}


def test_small_repeats_are_marked_many_at_a_time(monkeypatch):
    monkeypatch.setattr(repeats, "OCCURRENCES", 40)
    lots, together = [], repeats._together
    monkeypatch.setattr(repeats, "_together", lambda groups: (lots.append(len(lot[0])) or lot for lot in together(groups)))
    shared = [sentence(k, 4).encode()[:12] for k in range(100)]
    strings = [b"<%d>" % k + shared[k % 100] + b"<%d>" % (k * k) for k in range(300)]
    least = np.arange(300)[::-1] // 2
    expected = {(k, b) for k, s in enumerate(strings) for a in range(len(s) - 9) for b in range(a, a + 10)
                if any(s[a:a + 10] in t and least[i] < least[k] for i, t in enumerate(strings))}
    found = {(k, b) for k, start, end in zip(*repeats._covered(strings, least, 10)) for b in range(start, end)}
    assert found == expected and len(expected) >= 2000
    assert len(lots) > 1 and sum(lots) >= 5 * len(lots)


def test_strings_of_many_texts_are_those_of_each():
    texts = [sentence(k, 30) for k in range(6)] + ["", "short"]
    runs = [repeats.key_runs(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]), 50) for t in texts]
    keys = [np.unique(key)[::2] for _, key, _, _ in runs]
    rows = pa.RecordBatch.from_pydict({"id": list(range(8)), "content": list(range(8)), "text": texts,
                                       "keys": pa.array(keys, pa.list_(pa.int64()))}).slice(1)
    expected = [(i, key, first, texts[i].encode()[first:last + 50]) for i, (_, *run) in enumerate(runs) if i
                for key, first, last in zip(*(x.tolist() for x in run)) if key in keys[i]]
    found = repeats.keyed_strings(rows, 50).to_pylist()
    assert expected and [(r["id"], r["key"], r["start"], r["string"]) for r in found] == expected


def test_repeats_match_every_window(spark):
    shared = [sentence(100 + k, 12) for k in range(4)]
    texts = {i: " ".join([sentence(i, 5), shared[i % 4], sentence(i, 9), shared[(i * i) % 4][i % 9:], "é漢"]) for i in range(24)}
    texts |= {24: texts[3], 25: "a" * 300, 26: "b" + "a" * 120, 27: None, 28: "short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == expected


def test_common_phrase_in_new_surroundings_is_spread(spark, monkeypatch):
    phrase = sentence(5, 12)[:45]
    texts = [sentence(2 * i + 100, 12) + phrase + sentence(2 * i + 101, 12) for i in range(120)]
    texts += [texts[7][20:] + " end", "begin " + texts[90]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, most = repeats._covered, 40

    def bounded(strings, least, length):
        sizes = {}
        for s in strings:
            sizes[phrase.encode() in s] = sizes.get(phrase.encode() in s, 0) + 1
        assert sizes.get(True, 0) <= 2 * most
        return whole(strings, least, length)

    monkeypatch.setattr(repeats, "STRINGS", most)
    monkeypatch.setattr(repeats, "_covered", bounded)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        windows = [text[a:a + 50] for a in range(len(text) - 49)]
        gone = {b for a, w in enumerate(windows) if w in seen for b in range(a, a + 50)}
        expected[i] = "".join(c for b, c in enumerate(text) if b not in gone).encode()
        seen.update(windows)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()} == expected


def test_gram_hashes_are_made_once(spark, monkeypatch):
    plans, store = [], repeats.Steps.store
    monkeypatch.setattr(repeats.Steps, "store", lambda self, rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or store(self, rows))
    docs = spark.createDataFrame([(1, sentence(1, 40)), (2, "x " + sentence(1, 40))], "doc_id long, text string")
    assert [len(r.kept) for r in remove_repeats(docs).orderBy("doc_id").collect()] == [len(sentence(1, 40)), 2]
    assert max(plan.count("MapInArrow keys") for plan in plans) == 1


def test_copies_alone_are_not_searched(spark, monkeypatch):
    """Texts that only their own copies repeat, a repeated id with two texts, and null ids."""
    steps, store = [], repeats.Steps.store
    monkeypatch.setattr(repeats.Steps, "store", lambda self, rows: steps.append(store(self, rows)) or steps[-1])
    monkeypatch.setattr(repeats.Steps, "delete_all_but_last", lambda self: None)
    a, b, c = (sentence(k, 40) for k in range(3))
    rows = [(1, a), (2, a), (3, a), (4, b), (4, b[:90] + "!"), (5, b[:90] + "?"), (None, c), (None, c), (6, c), (7, None), (8, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [(1, a), (2, ""), (3, ""), (4, b), (4, b[:90] + "!"), (5, "?"), (None, c), (None, c), (6, c), (7, ""), (8, "")]
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in found) == sorted((i or 0, t.encode()) for i, t in kept)
    placed = next(step for step in steps if "string" in step.columns)
    assert {r.id for r in placed.select("id").distinct().collect()} == {4, 5}


def test_repeats_of_odd_rows(odd_docs):
    found = [(r.doc_id, r.n_bytes, len(r.kept)) for r in remove_repeats(odd_docs).collect()]
    assert len(found) == 13 and (4, 0, 0) in found
    assert {size == left for i, size, left in found if i in (None, 1)} == {True}
    assert [left for i, _, left in found if i == 2] == [0]


def test_empty_tables(no_docs):
    assert exact_copies(no_docs).isEmpty() and drop_exact_copies(no_docs).isEmpty()
    assert near_duplicates(no_docs).isEmpty() and repeated_spans(no_docs).isEmpty()

"""Language, toxicity and quality on held-out rows, and nearest neighbours
against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from growthlens.llm import crf, neighbours
from growthlens.llm.language import fit_languages, tag_languages
from growthlens.llm.neighbours import nearest_neighbours
from growthlens.llm.quality import fit_quality, score_quality
from growthlens.llm.toxicity import fit_toxicity, score_toxicity


def invented(spark, make, n=240):
    return spark.createDataFrame([(i, *make(random.Random(i), i)) for i in range(n)], "doc_id long, text string, label string")


def word(rng, syllables):
    return "".join(rng.choice(syllables) for _ in range(rng.randint(1, 3)))


NORTH, SOUTH = ("ska", "ør", "nde", "ing"), ("ello", "ita", "are", "ío")


def test_languages_and_switches(spark, odd_docs):
    docs = invented(spark, lambda rng, i: (" ".join(word(rng, (NORTH, SOUTH)[i % 2]) for _ in range(40)), ("n", "s")[i % 2]))
    model = fit_languages(docs, docs.where("doc_id < 160").select("doc_id", "label"))
    held = tag_languages(docs.where("doc_id >= 160"), model).collect()
    assert all(r.lang_pred == r.label and 0.5 < r.lang_score <= 1 for r in held)
    mixed = "skaing nde ørnde ingska elloita are ítaello areita"
    row = tag_languages(spark.createDataFrame([(mixed,)], "text string"), model).first()
    assert [s.lang for s in row.lang_spans] == ["n", "s"]
    assert mixed.encode()[row.lang_spans[1].start:].startswith(b"ello")
    odd = {r.doc_id: r for r in tag_languages(odd_docs, model).collect()}
    assert {odd[i].lang_pred for i in (4, 5, 6, 11)} == {"und"} and odd[4].lang_score == 0 and odd[7].kept == "x"
    with pytest.raises(ValueError):
        tag_languages(odd_docs.withColumnRenamed("kept", "lang_pred"), model)


def test_toxic_words_are_found_in_new_texts(spark, odd_docs):
    def make(rng, i):
        words = [word(rng, NORTH + SOUTH) for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(("grumpf", "grumpf!", "Zork"))
        return " ".join(words), str(int(i % 3 == 0))
    docs = invented(spark, make, 400)
    model = fit_toxicity(docs, docs.where("doc_id < 300").selectExpr("doc_id", "cast(label as int) label"))
    held = score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.toxic_score >= 0.5) == (r.label == "1") for r in held]) > 0.95
    spans = {r.text.encode()[s.start:s.end].decode().strip("!").lower() for r in held for s in r.toxic_spans if r.label == "1"}
    assert {"grumpf", "zork"} <= spans
    odd = {r.doc_id: r for r in score_toxicity(odd_docs, model).collect()}
    assert odd[4].toxic_score == 0 and odd[4].toxic_spans == []


def test_quality_of_new_texts(spark, odd_docs):
    def make(rng, i):
        words = [word(rng, NORTH + SOUTH) for _ in range(30)]
        return (" ".join(words), "1") if i % 4 else (" | ".join(words), "0")
    docs = invented(spark, make)
    model = fit_quality(docs, docs.where("doc_id < 160").selectExpr("doc_id", "cast(label as int) label"))
    assert all((r.quality_score >= 0.7) == (r.label == "1") for r in score_quality(docs.where("doc_id >= 160"), model).collect())
    assert all(0 <= r.quality_score <= 1 for r in score_quality(odd_docs, model).collect())


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(1)
    scores, links, begins = rng.normal(size=(2, 9)), rng.normal(size=(2, 2)), np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], dtype=bool)
    total = np.zeros((2, 9))
    weight_of_all = 0.0
    for path in np.ndindex(*(2,) * 9):
        weight = np.exp(sum(scores[k, t] for t, k in enumerate(path))
                        + sum(links[path[t - 1], path[t]] for t in range(1, 9) if not begins[t]))
        weight_of_all += weight
        total[list(path), range(9)] += weight
    assert np.allclose(crf.forward_backward(scores, begins, links)[0], total / weight_of_all)


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))]
    rows[5:40] = [(i, rows[5][1]) for i in range(5, 40)]
    rows += [(300, None), (301, [0.0] * 8), (302, [None] + [1.0] * 7), (303, [float("nan")] * 8), (304, [1.0] * 3), (7, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    usable = {i: np.array(v) for i, v in rows[:300]}
    expected = [(q, k + 1, i) for q in range(0, 300, 10) for k, (_, i) in enumerate(sorted(
        (float(np.sqrt(((v - usable[q]) ** 2).sum())), i) for i, v in usable.items() if i != q)[:10])]
    hits = set(expected) & {(r.query_id, r.rank, r.vec_id) for r in found}
    assert len(found) == len(expected) and len(hits) > 0.95 * len(expected)
    assert nearest_neighbours(table.where("vec_id < 0"), table).isEmpty()


def test_neighbours_in_a_table_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 48)
    vectors = np.random.default_rng(6).normal(size=(6000, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    true = {(q, int(i)) for q in range(0, 6000, 100) for i in np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found) == 600 and len(true & {(r.query_id, r.vec_id) for r in found}) > 0.9 * len(true)


def test_neighbours_in_a_dense_cluster_larger_than_a_block(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=16) + 0.01 * rng.normal(size=(8000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    true = {(q, int(i)) for q in range(0, 8000, 100) for i in np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found) == 800 and len(true & {(r.query_id, r.vec_id) for r in found}) > 0.9 * len(true)


def test_one_short_vector_does_not_set_the_length(spark):
    rows = [(0, [1.0] * 3)] + [(i, [float(i), 1.0, 2.0, 3.0]) for i in range(1, 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table, k=1).where("query_id in (0, 1, 5)").collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(1, 2), (5, 4)}

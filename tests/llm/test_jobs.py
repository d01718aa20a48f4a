"""The corpus jobs over whole tables: folds, thresholds and digests, and the
stages of the corpus pipeline."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from growthlens.llm import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize("job, label, folds, held, threshold, least", [
    (jobs.toxicity_scores, "toxic", 5, 0, 0.5, 0.9), (jobs.quality_scores, "quality", 4, 2, 0.7, 0.95)])
def test_scores_agree_with_labels_not_learned_from(spark, job, label, folds, held, threshold, least):
    # The smaller tables hold out six toxic documents, too few to judge a model by.
    data = str(data_root() / "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    rows = job(spark, data).collect()
    assert sorted(r.doc_id for r in rows) == sorted(
        r.doc_id for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id").collect())
    assert all(r.held_out == (fold(r.doc_id, folds) == held) and 0 <= r.score <= 1
               and r.predicted == (r.score >= threshold) for r in rows)
    # Classes are uneven, so count how often a document of label 1 scores above one of label 0.
    scores = {y: [r.score for r in rows if r.held_out and labels.get(r.doc_id) == y] for y in (0, 1)}
    above = [(x > y) + (x == y) / 2 for x in scores[1] for y in scores[0]]
    assert above and sum(above) / len(above) >= least, sum(above) / len(above)


def test_languages_agree_with_labels_not_learned_from(spark, sf01, documents):
    rows = jobs.predicted_languages(spark, sf01).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == documents[r.doc_id].lang for r in rows if r.held_out and documents[r.doc_id].lang]
    assert len(right) > 100 and sum(right) / len(right) >= 0.95


def test_newest_of_equal_texts_stays(spark, sf01, documents):
    groups = defaultdict(list)
    for i, r in documents.items():
        groups[r.text or ""].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    found = jobs.exact_copy_groups(spark, sf01).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == want


def test_mix_takes_what_the_targets_allow(spark, sf01, documents):
    rows = jobs.source_mix(spark, sf01).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in documents.items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        source = documents[r.doc_id].source
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], r.size)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_language_stage_drops_what_is_in_no_one_language(spark, sf01, documents):
    """A text of letters stays or goes by what the model makes of its words."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    by_lang = defaultdict(list)
    for r in documents.values():
        if r.lang and len((r.text or "").split()) >= 60:
            by_lang[r.lang].append(r.text.split()[:60])
    assert len(by_lang) >= 3
    # Made up for the test: as many words of every language, and none but marks.
    mixed = " ".join(word for lang in sorted(by_lang) for word in by_lang[lang][0])
    row = next(iter(documents.values())).asDict()
    added = spark.createDataFrame([row | {"doc_id": -1, "text": mixed, "lang": None},
                                   row | {"doc_id": -2, "text": "!!! 123", "lang": None},
                                   row | {"doc_id": -3, "text": None, "lang": None}], docs.schema)
    kept = corpus_pipeline.known_language(spark, docs.unionByName(added), sf01)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & {-1, -2, -3}
    assert len(ids) >= 0.99 * sum(bool(re.search(r"[^\W\d_]", r.text or "")) for r in documents.values())

"""The most similar rows against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from growthlens.operators import related


def by_all_pairs(vectors: dict, k: int) -> dict:
    """For each id the k largest cosines."""
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], dtype=float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    far = np.sum((x[:, None] - x) ** 2, axis=2)
    np.fill_diagonal(far, np.inf)
    return {i: 1 - np.sort(row)[:min(k, len(ids) - 1)] / 2 for i, row in zip(ids, far)}


@pytest.mark.parametrize("block", [4096, 60])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(related, "BLOCK", block)
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(300, 3)), rng.normal(size=(250, 3)) * 1e-3 + [1, 2, 3]])
    rows = {f"D{i:04d}": v.tolist() for i, v in enumerate(x)}
    rows |= {f"C{i:04d}": [2.0, 2.0, 1.0] for i in range(40)}     # copies of one text
    odd = [("zero", [0.0, 0.0, 0.0]), ("none", None)]
    found = related.most_similar(spark.createDataFrame([*rows.items(), *odd], "id string, vector array<double>").repartition(4), 10, "id")
    lists = {}
    for row in found.orderBy("id", "rank").collect():
        lists.setdefault(row.id, []).append(row)
    true = by_all_pairs(rows, 10)
    assert set(lists) == set(rows)
    for name, near in lists.items():
        assert [r.rank for r in near] == list(range(1, 11)) and len({r.related_id for r in near} - {name}) == 10
        assert np.allclose([r.cosine for r in near], true[name], atol=1e-10)
        exact = [np.dot(rows[name], rows[r.related_id]) / np.linalg.norm(rows[name]) / np.linalg.norm(rows[r.related_id]) for r in near]
        assert np.allclose([r.cosine for r in near], exact, atol=1e-10)
    assert [r.related_id for r in lists["C0005"]] == [f"C{i:04d}" for i in range(11) if i != 5]


def test_few_rows(spark):
    schema = "id string, vector array<double>"
    assert related.most_similar(spark.createDataFrame([], schema), 10, "id").isEmpty()
    assert related.most_similar(spark.createDataFrame([("a", [1.0])], schema), 10, "id").isEmpty()
    found = related.most_similar(spark.createDataFrame([("a", [1.0, 0.0]), ("b", [-1.0, 0.0]), ("c", [0.0, 2.0])], schema), 10, "id")
    assert sorted((r.id, r.rank, r.related_id, round(r.cosine, 9)) for r in found.collect()) == [
        ("a", 1, "c", 0), ("a", 2, "b", -1), ("b", 1, "c", 0), ("b", 2, "a", -1), ("c", 1, "a", 0), ("c", 2, "b", 0)]


def test_most_pairs_are_never_compared():
    x = np.random.default_rng(1).normal(size=(20_000, 3))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x = x[np.argsort(related._curve(x, x.min(axis=0), x.max(axis=0)))]
    assert related.nearest(x, x, 11)[2] < len(x) ** 2 / 5


def test_rows_ask_no_farther_than_they_need():
    x = np.random.default_rng(2).normal(size=(6_000, 3))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x = x[np.argsort(related._curve(x, x.min(axis=0), x.max(axis=0)))]
    own, other = x[:3_000], x[3_000:]
    reach = related.nearest(own, own, 11)[0][:, -1]
    far, _, compared = related.nearest(own, other, 11, reach)
    free, _, all_compared = related.nearest(own, other, 11)
    near = free <= reach[:, None]
    assert np.array_equal(far[near], free[near]) and compared < all_compared / 2

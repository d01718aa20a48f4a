"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from growthlens.llm.whitening import Spectrum, fit_whitening, whiten, whitened_components

rng = np.random.default_rng(7)
ROWS = {
    "spread": rng.normal(size=(90, 12)) * np.linspace(0.01, 100, 12),
    "few directions": rng.normal(size=(80, 3)) @ rng.normal(size=(3, 9)),
    "whole numbers": rng.integers(-2, 3, size=(70, 8)).astype(float),
    "repeated": np.repeat(rng.normal(size=(4, 6)), 9, axis=0),
    "equal eigenvalues": np.eye(7),
    "zeros": np.zeros((3, 4)),
}


@pytest.mark.parametrize("rows", ROWS.values(), ids=ROWS.keys())
def test_updates_give_the_spectrum_of_the_sum(rows):
    half = len(rows) // 2
    parts = [reduce(Spectrum.add, part, Spectrum.empty(rows.shape[1])) for part in (rows[:half], rows[half:])]
    found, true = parts[0].merge(parts[1]), rows.T @ rows
    size = max(np.linalg.norm(true), 1e-300)
    assert np.abs(found.vectors @ np.diag(found.values) @ found.vectors.T - true).max() < 1e-13 * size
    assert np.abs(found.vectors.T @ found.vectors - np.eye(len(true))).max() < 1e-12


def vectors_with_odd_rows(spark, x: np.ndarray, kind: str):
    rows = [(i, [kind(c) for c in v], 1.5) for i, v in enumerate(x)]
    rows += [(1000, None, 1.0), (1001, [], 1.0), (1002, [None] * x.shape[1], None), (1003, [kind(1)], 1.0), (None, rows[0][1], None), (0, rows[0][1], 0.5)]
    if kind is float:
        rows += [(1004, [float("nan")] * x.shape[1], 1.0), (1005, [float("inf")] * x.shape[1], 1.0)]
    return spark.createDataFrame(rows, f"vec_id long, vector array<{'double' if kind is float else 'long'}>, explained double").repartition(5)


@pytest.mark.parametrize("kind", [float, int])
def test_whitened_vectors_match_an_exact_decomposition(spark, kind):
    x = rng.integers(-300, 300, size=(400, 10)) @ rng.integers(-2, 3, size=(10, 10)) + 1_000_000
    table = vectors_with_odd_rows(spark, x, kind)
    model = fit_whitening(table, components=4)
    different = np.unique(x, axis=0)
    off = different - different.mean(axis=0)
    values, vectors = np.linalg.eigh(off.T @ off / len(off))
    true = (x - different.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert model.count == len(different) and model.identity_error < 1e-10
    assert np.allclose(model.explained, values[::-1] / values.sum(), rtol=1e-9)
    found = whiten(table, model, components=4).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in found) == sorted([(False, i) for i in range(len(x))] + [(True, 0), (False, 0)])
    sign = np.sign(np.array(found[0].whitened) * true[found[0].vec_id or 0])
    for row in found:
        assert np.allclose(np.array(row.whitened) * sign, true[row.vec_id or 0], atol=1e-9)


def test_directions_without_variance_are_null(spark):
    table = spark.createDataFrame([(1, [1, 5]), (2, [3, 5])], "vec_id long, vector array<long>")
    rows = whitened_components(table).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened is None, r.explained) for r in rows] == [
        (1, 1, 2, 4, False, 1.0), (1, 2, 2, 4, True, 0.0), (2, 1, 2, 4, False, 1.0), (2, 2, 2, 4, True, 0.0)]
    assert abs(rows[0].whitened) == pytest.approx(1) and rows[0].whitened == pytest.approx(-rows[2].whitened)


def test_without_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, vector array<long>")
    assert fit_whitening(empty) is None
    assert whitened_components(empty).isEmpty() and whitened_components(empty.limit(0)).isEmpty()

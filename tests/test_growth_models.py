"""Growth by tier on small tables made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from growthlens.operators import models as mdl
from growthlens.plans import growth_models, modelling

WIDTH = 437


def write_tables(spark, folder, low_growth=0.001, extra_lines=()):
    """Users whose first number tells their tier and whose second their growth."""
    rng = np.random.default_rng(2)
    users, lines = [], []
    for i in range(120):
        tier, size = i % 3, i % 7
        growth = (low_growth * (size + 1) / 8, 0.003 + size * 0.001, 0.02 + size * 0.002)[tier]
        users.append((f"U{i}", growth))
        lines.append((f"U{i} {tier} {growth * 1000 if tier else size + 1} " + " ".join(map(str, rng.integers(0, 3, WIDTH - 2))),))
    numbers = " ".join(["1", "4"] + ["0"] * (WIDTH - 2))
    lines += [(f"S1 {numbers}",), ("S2 " + numbers[2:],), (f"S3 {numbers} 5",), (f"S3 {numbers}",), *extra_lines]
    path = str(folder)
    spark.createDataFrame(users, "user_id string, growth double").write.parquet(f"{path}/growth_targets.parquet")
    spark.createDataFrame(lines, "line string").write.parquet(f"{path}/attribute_lines.parquet")
    listed = [(1, "S3"), (2, "S2"), (3, "S1"), (4, "S3")]
    spark.createDataFrame(listed, "line_no long, user_id string").write.parquet(f"{path}/scoring_ids.parquet")
    return path


def test_every_line_gets_its_users_tier_and_growth(spark, tmp_path):
    path = write_tables(spark, tmp_path / "a")
    rows = growth_models.predict_growth_by_tier(spark, path, str(tmp_path / "out")).collect()
    assert [(r.line_no, r.user_id, r.tier) for r in rows] == [(1, "S3", 1), (2, "S2", None), (3, "S1", 1), (4, "S3", 1)]
    assert rows[1].prediction is None and rows[0].prediction == rows[2].prediction == rows[3].prediction
    assert np.isfinite(rows[0].prediction)
    assert {r.user_id for r in spark.read.parquet(str(tmp_path / "out/width_report")).collect()} == {"S2", "S3"}


def test_tiers_learn_from_their_own_users_alone(spark, tmp_path):
    weights = []
    for name, growth in (("a", 0.001), ("b", 0.0004)):
        rows = growth_models.growth_labelled_rows(spark, write_tables(spark, tmp_path / name, low_growth=growth), WIDTH)
        weights.append({r.tier: np.array(r.weights) for r in growth_models.fit_tiered_growth(rows).weights.collect()})
    assert set(weights[0]) == {0, 1, 2}
    assert not np.allclose(weights[0][0], weights[1][0])
    assert all(np.allclose(weights[0][t], weights[1][t], rtol=1e-6, atol=1e-12) for t in (1, 2))


def test_a_listed_user_without_a_line_fails_the_job(spark, tmp_path):
    path = write_tables(spark, tmp_path / "a")
    spark.createDataFrame([(9, "nobody")], "line_no long, user_id string").write.mode("append").parquet(f"{path}/scoring_ids.parquet")
    with pytest.raises(ValueError, match="nobody"):
        growth_models.predict_growth_by_tier(spark, path)


def test_group_statistics_equal_those_of_each_group(spark):
    rng = np.random.default_rng(0)
    x, y, g = rng.normal(size=(50, 4)), rng.normal(size=50), rng.integers(0, 3, 50)
    rows = spark.createDataFrame([(int(a), b.tolist(), float(c)) for a, b, c in zip(g, x, y)], "g int, features array<double>, label double")
    found = mdl.grouped_gram_statistics(rows.repartition(4), 4, "g")
    for group in range(3):
        part = x[g == group]
        assert found[group].n == len(part) and np.allclose(found[group].xtx, part.T @ part) and np.allclose(found[group].xty, part.T @ y[g == group])


def test_models_are_compared_on_the_same_users(spark, sf01):
    rows = growth_models.compare_growth_models(spark, sf01).collect()
    assert {r.model for r in rows} == {"constant", "linear", "tiered", "boosted"} and len({r.n_test for r in rows}) == 1
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4] and [r["rank"] for r in sorted(rows, key=lambda r: r.mse)] == [1, 2, 3, 4]
    assert all(np.isfinite(r.mse) and r.hit_rate == r.hits / r.n_test for r in rows)


def test_step_sweep_has_every_setting_once(spark, sf01):
    rows = modelling.regression_step_sweep(spark, sf01).collect()
    settings = {(n, 0.1) for n in modelling.SWEEP_ITERATIONS} | {(100, s) for s in modelling.SWEEP_STEPS}
    assert {(r.iterations, r.step) for r in rows} == settings and len(rows) == len(settings)
    assert len({r.n_test for r in rows}) == 1 and all(r.hits <= r.n_test and r.hit_rate == r.hits / r.n_test for r in rows)

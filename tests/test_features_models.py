"""Scaling, chi-square selection, the keyed split and the models, checked
against Spark ML's own implementations and planted signal (all inputs are
made up for the tests)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.functions.stats import chi2_upper_tail
from growthlens.operators import features as feat
from growthlens.operators import models as mdl


def test_scaling_divides_by_sample_deviation_without_centring(spark):
    df = spark.createDataFrame([("a", [2.0, 7.0]), ("b", [4.0, 7.0]), ("c", [6.0, 7.0])], "id string, features array<double>")
    got = {r.id: r.features for r in feat.scale_features(df).collect()}
    assert got["a"] == pytest.approx([1.0, 0.0]) and got["c"] == pytest.approx([3.0, 0.0])


def _chi_rows(spark):
    rows = []
    for i in range(40):
        label = float(i % 2)
        f1 = 1.0 - label if i < 4 else label
        rows.append((label, [float(i), f1]))
    return spark.createDataFrame(rows, "label double, features array<double>")


def test_chi_square_statistics_and_rankings(spark):
    scores = {r.feature_index: r for r in feat.chi_square_scores(_chi_rows(spark)).collect()}
    assert scores[1].statistic == pytest.approx(40.0) and scores[1].dof == 39
    assert scores[2].statistic == pytest.approx(25.6) and scores[2].dof == 1
    by_stat = feat.rank_by_statistic(feat.chi_square_scores(_chi_rows(spark)), 1).collect()
    by_p = feat.rank_by_p_value(feat.chi_square_scores(_chi_rows(spark)), 1).collect()
    assert by_stat[0].feature_index == 1 and by_p[0].feature_index == 2


def test_chi_square_matches_spark_chi_square_test(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import ChiSquareTest
    rnd = random.Random(7)
    rows = [(float(rnd.randrange(3)), [float(rnd.randrange(4)), float(rnd.randrange(2)), 5.0]) for _ in range(200)]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    ours = {r.feature_index: r for r in feat.chi_square_scores(df).collect()}
    ref = ChiSquareTest.test(df.select("label", array_to_vector("features").alias("f")), "f", "label").collect()[0]
    for i in range(3):
        assert ours[i + 1].statistic == pytest.approx(ref.statistics[i], abs=1e-9)
        assert ours[i + 1].dof == ref.degreesOfFreedom[i]
        assert ours[i + 1].p_value == pytest.approx(ref.pValues[i], abs=1e-9)


def test_chi_square_tail_probability():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(6.0, 2) == pytest.approx(np.exp(-3.0), rel=1e-12)
    assert chi2_upper_tail(0.0, 5) == 1.0 and chi2_upper_tail(12.0, 0) == 1.0
    assert chi2_upper_tail(500.0, 10) < 1e-90


def test_keyed_split_is_independent_of_partitioning(spark):
    ids = spark.range(2000).select(F.format_string("U%07d", "id").alias("user_id"))
    a = {r.user_id: r.part for r in feat.keyed_split(ids.repartition(1), "user_id").collect()}
    b = {r.user_id: r.part for r in feat.keyed_split(ids.repartition(13), "user_id").collect()}
    assert a == b and len(a) == 2000
    share = sum(p == "test" for p in a.values()) / len(a)
    assert abs(share - 0.4) < 0.02 + 3 / np.sqrt(2000)


def test_gradient_descent_single_step(spark):
    df = spark.createDataFrame([([1.0], 2.0), ([2.0], 4.0)], "features array<double>, label double")
    run = mdl.gradient_descent(mdl.gram_statistics(df, 1), step=0.1, iterations=1)
    assert run.weights[0] == pytest.approx(0.5) and run.steps == 1


def test_gradient_descent_matches_mllib_sgd(spark):
    from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(120, 4))
    y = x @ np.array([0.5, -1.0, 0.25, 2.0]) * 1000
    df = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(x, y)],
                               "features array<double>, label double")
    run = mdl.gradient_descent(mdl.gram_statistics(df, 4), step=0.1, iterations=200)
    rdd = spark.sparkContext.parallelize([LabeledPoint(float(t), list(map(float, r))) for r, t in zip(x, y)], 3)
    ref = LinearRegressionWithSGD.train(rdd, iterations=200, step=0.1, miniBatchFraction=1.0,
                                        intercept=False, convergenceTol=0.001)
    assert np.allclose(run.weights, ref.weights.toArray(), rtol=1e-9, atol=1e-9)


def test_gram_statistics_match_numpy(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(50, 3))
    y = rnd.normal(size=50)
    df = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(x, y)],
                               "features array<double>, label double").repartition(4)
    stats = mdl.gram_statistics(df, 3)
    assert stats.n == 50
    assert np.allclose(stats.xtx, x.T @ x) and np.allclose(stats.xty, x.T @ y) and stats.yty == pytest.approx(y @ y)


def test_least_squares_recovers_exact_weights(spark):
    rnd = np.random.default_rng(11)
    x = rnd.normal(size=(40, 2))
    df = spark.createDataFrame([(list(map(float, r)), float(2 * r[0] - r[1])) for r in x],
                               "features array<double>, label double")
    assert mdl.model_weights(mdl.fit_least_squares(df)) == pytest.approx([2.0, -1.0], abs=1e-8)


def _clusters(spark, n=90):
    rnd = np.random.default_rng(2)
    rows = []
    for i in range(n):
        c = i % 3
        rows.append((f"U{i}", float(c), list(map(float, rnd.normal(loc=10 * c, scale=1.0, size=4)))))
    return spark.createDataFrame(rows, "user_id string, label double, features array<double>")

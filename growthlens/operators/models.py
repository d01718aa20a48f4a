"""Model training and scoring.

Linear models fitted by full-batch gradient descent need, at every step,
``mean((w.x - y) x) = (X'X w - X'y) / n``.  Rather than one Spark job per step
(hundreds of passes over the data), one pass computes the sufficient
statistics ``X'X``, ``X'y``, ``y'y`` and ``n``: every partition builds its own
partial with NumPy (``mapInPandas``) and the partials are summed per matrix
row by a distributed aggregation.  The statistics are ``width x width``
doubles, independent of the number of rows, and the descent itself then runs
on that small matrix.  This is the same reduction Spark's normal-equation
solver uses; the arithmetic of every step is unchanged.

Tree and perceptron classifiers and exact least squares use ``pyspark.ml``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.numeric import round4
from growthlens.functions.vectors import dot


@dataclass
class GramStats:
    """Sufficient statistics of least squares over ``n`` rows."""
    n: int
    xtx: np.ndarray
    xty: np.ndarray
    yty: float


def _partial_gram(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for pdf in batches:
            for group, rows in pdf.groupby("g"):
                x = np.vstack(rows["x"].to_numpy()).astype(np.float64)
                y = rows["y"].to_numpy(dtype=np.float64)
                held = sums.setdefault(group, [np.zeros((width, width)), np.zeros(width), np.zeros(2)])
                held[0] += x.T @ x
                held[1] += x.T @ y
                held[2] += (float(len(y)), float(y @ y))
        for group, (xtx, xty, rest) in sums.items():
            yield pd.DataFrame({"group_id": group, "row_id": range(width + 2), "values": [*xtx, xty, rest]})
    return run


def gram_statistics(df: DataFrame, width: int, features_col: str = "features",
                    label_col: str = "label") -> GramStats:
    """``X'X``, ``X'y``, ``y'y`` and ``n`` of ``df`` in one pass."""
    groups = grouped_gram_statistics(df.withColumn("__all", F.lit(0)), width, "__all", features_col, label_col)
    return groups.get(0, GramStats(0, np.zeros((width, width)), np.zeros(width), 0.0))


def grouped_gram_statistics(df: DataFrame, width: int, group_col: str, features_col: str = "features",
                            label_col: str = "label") -> dict[int, GramStats]:
    """The statistics of each group of rows, all in one pass.  ``group_col`` is an
    integer with few values, such as a tier.

    Each task emits ``width + 2`` partial rows a group; they are summed per row
    id by ``Summarizer`` across tasks, and only the final ``width x width``
    matrices reach the driver.
    """
    parts = (df.select(F.col(group_col).cast("int").alias("g"), F.col(features_col).alias("x"),
                       F.col(label_col).cast("double").alias("y"))
             .mapInPandas(_partial_gram(width), "group_id int, row_id int, values array<double>"))
    summed = (parts.groupBy("group_id", "row_id")
              .agg(vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("s"))
              .collect())
    found = {}
    for group in {r["group_id"] for r in summed}:
        by_id = {r["row_id"]: np.asarray(r["s"], dtype=np.float64) for r in summed if r["group_id"] == group}
        n, yty = by_id[width + 1]
        found[group] = GramStats(int(round(n)), np.vstack([by_id[i] for i in range(width)]), by_id[width], float(yty))
    return found


def ridge_weights(stats: GramStats, penalty: float = 0.01) -> np.ndarray:
    """Weights of a linear regression without intercept, for features brought to
    a root mean square of 1 and a small penalty, which keeps them finite with
    fewer rows than features or with equal ones.  Features that are always 0
    have weight 0."""
    size = np.sqrt(np.diagonal(stats.xtx) / max(stats.n, 1))
    scale = np.divide(1.0, size, out=np.zeros_like(size), where=size > 0)
    g = stats.xtx * np.outer(scale, scale) / max(stats.n, 1)
    return scale * np.linalg.solve(g + penalty * np.eye(len(size)), stats.xty * scale / max(stats.n, 1))


@dataclass
class DescentRun:
    """Weights after the last step taken, with per-step diagnostics."""
    weights: np.ndarray
    steps: int
    diverged: bool
    trace: list[dict] = field(default_factory=list)
    snapshots: dict[int, np.ndarray] = field(default_factory=dict)


def gradient_descent(stats: GramStats, step: float = 0.1, iterations: int = 200,
                     tol: float = 1e-3, stop_early: bool = True,
                     snapshot_at: tuple[int, ...] = ()) -> DescentRun:
    """Full-batch descent without intercept, starting at zero.

    Step ``t`` sets ``w -= (step / sqrt(t)) * (X'X w - X'y) / n``.  From
    ``t = 2`` the run stops once ``|dw| < tol * max(|w|, 1)`` (when
    ``stop_early``).  ``snapshot_at`` records the weights after those step
    counts (the last weights when the run stopped before).
    """
    width = stats.xty.shape[0]
    w = np.zeros(width)
    if stats.n == 0:
        return DescentRun(w, 0, False)
    g = stats.xtx / stats.n
    b = stats.xty / stats.n
    c = stats.yty / stats.n
    trace, snaps = [], {}
    steps, diverged = 0, False
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(1, iterations + 1):
            w_new = w - (step / math.sqrt(t)) * (g @ w - b)
            delta = float(np.linalg.norm(w_new - w))
            w = w_new
            steps = t
            w_norm = float(np.linalg.norm(w))
            mse = float(w @ g @ w - 2.0 * (w @ b) + c)
            converged = t >= 2 and delta < tol * max(w_norm, 1.0)
            trace.append({"t": t, "mse": mse, "delta": delta, "w_norm": w_norm,
                          "converged": bool(converged)})
            if t in snapshot_at:
                snaps[t] = w.copy()
            if not np.all(np.isfinite(w)):
                diverged = True
                break
            if stop_early and converged:
                break
    for t in snapshot_at:
        snaps.setdefault(t, w.copy())
    return DescentRun(w, steps, diverged, trace, snaps)


def weights_frame(spark: SparkSession, settings: list[tuple], key_schema: str) -> DataFrame:
    """A small frame of ``(keys..., weights array<double>)``, one row per fitted
    setting; its size is the number of settings times the width."""
    schema = f"{key_schema}, weights array<double>"
    rows = [tuple(keys) + ([float(v) for v in w],) for *keys, w in settings]
    return spark.createDataFrame(rows, schema)


def score_with_weights(rows: DataFrame, weights: DataFrame, features_col: str = "features",
                       out_col: str = "prediction") -> DataFrame:
    """``rows`` x ``weights`` with ``prediction = features . weights``.  The
    weights frame holds one row per setting, so it is broadcast."""
    return (rows.crossJoin(F.broadcast(weights))
            .withColumn(out_col, dot(features_col, "weights")))


def tolerance_hit(prediction: str = "prediction", label: str = "label", tol: float = 0.0005):
    """``label - tol <= round4(prediction) <= label + tol``, bounds in doubles;
    only the prediction is rounded."""
    r = round4(prediction)
    return (r >= F.col(label) - tol) & (r <= F.col(label) + tol)


def as_vector(df: DataFrame, features_col: str = "features", out_col: str = "vec") -> DataFrame:
    return df.withColumn(out_col, array_to_vector(features_col))


def fit_decision_tree(train: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = 1234,
                      label_col: str = "label", features_col: str = "features"):
    """Gini classification tree over continuous features."""
    clf = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins,
                                 seed=seed, labelCol=label_col, featuresCol="vec")
    return clf.fit(as_vector(train, features_col))


def fit_mlp(train: DataFrame, hidden: tuple[int, ...] = (5, 4), classes: int = 3,
            block_size: int = 128, seed: int = 1234, max_iter: int = 100,
            label_col: str = "label", features_col: str = "features"):
    """Feed-forward network with layers ``[width, *hidden, classes]``; the
    width is read from the first row (one row reaches the driver)."""
    width = len(train.select(features_col).first()[0])
    clf = MultilayerPerceptronClassifier(layers=[width, *hidden, classes], blockSize=block_size,
                                         seed=seed, maxIter=max_iter, labelCol=label_col,
                                         featuresCol="vec")
    return clf.fit(as_vector(train, features_col))


def fit_least_squares(train: DataFrame, label_col: str = "label", features_col: str = "features"):
    """Exact least squares without intercept or penalty (normal equations
    when the width allows, quasi-Newton otherwise)."""
    reg = LinearRegression(fitIntercept=False, regParam=0.0, elasticNetParam=0.0,
                           standardization=False, labelCol=label_col, featuresCol="vec")
    return reg.fit(as_vector(train, features_col))


def fit_boosted_trees(train: DataFrame, rounds: int = 20, max_depth: int = 3, step: float = 0.1, seed: int = 1234,
                      label_col: str = "label", features_col: str = "features"):
    """Gradient-boosted regression trees; each round corrects a part of the
    error that is left."""
    reg = GBTRegressor(maxIter=rounds, maxDepth=max_depth, stepSize=step, subsamplingRate=0.7, seed=seed,
                       labelCol=label_col, featuresCol="vec")
    return reg.fit(as_vector(train, features_col))


def predict(model, df: DataFrame, features_col: str = "features") -> DataFrame:
    """``df`` with ``prediction`` from a fitted ``pyspark.ml`` model."""
    out = model.transform(as_vector(df, features_col))
    keep = [c for c in out.columns if c not in ("vec", "rawPrediction", "probability")]
    return out.select(*keep)


def model_weights(model) -> list[float]:
    """Coefficients of a fitted linear model, as a Python list."""
    return [float(v) for v in model.coefficients.toArray()]



def score_prefix(rows: DataFrame, weights: DataFrame, features_col: str = "features",
                 out_col: str = "prediction") -> DataFrame:
    """Like ``score_with_weights`` but over the common prefix of features and
    weights (extra positions on either side are ignored); null features give
    a null prediction."""
    products = F.zip_with(features_col, "weights",
                          lambda x, w: F.coalesce(x * w, F.lit(0.0)))
    total = F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
    return (rows.crossJoin(F.broadcast(weights))
            .withColumn(out_col, F.when(F.col(features_col).isNotNull(), total)))

"""Document quality from a naive Bayes support vector machine."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructType

from growthlens.llm.bytewords import mix, slices, text_bytes, words
from growthlens.llm.samples import fit_in_one_task, has_learned, labelled_sample

BUCKETS = 1 << 16
GRAMS = (1, 2, 3, 4)
REPEATS = 24   # further indicators: 1, 2, 4, ... pairs of neighbouring words that are the same
SIZE = BUCKETS + REPEATS


def _buckets(data: np.ndarray) -> list[np.ndarray]:
    """The bucket of every byte n-gram, by length and place."""
    code = np.zeros(len(data), dtype=np.uint64)
    found = []
    for n in range(1, max(GRAMS) + 1):
        code = code[:len(data) - n + 1] * np.uint64(256) + data[n - 1:] if len(data) >= n else code[:0]
        if n in GRAMS:
            found.append((mix(code + np.uint64(n << 40)) % np.uint64(BUCKETS)).astype(np.int32))
    return found


def _indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the buckets of the n-grams that it holds: byte n-grams by their
    hash, and pairs of one word twice by how many there are."""
    data, first = text_bytes(column)
    found = words(column, lower=False)
    same = np.zeros(len(found.hash) + 1, dtype=np.int64)
    same[1:-1] = found.hash[1:] == found.hash[:-1]
    same[found.first] = 0
    same = np.concatenate([[0], np.cumsum(same)])
    twice = same[found.first[1:]] - same[found.first[:-1]]
    grams = _buckets(data)
    seen = np.zeros(SIZE, dtype=bool)
    for a, b, pairs in zip(first[:-1], first[1:], twice.tolist()):
        for n, codes in zip(GRAMS, grams):
            seen[codes[a:max(a, b - n + 1)]] = True
        seen[BUCKETS:BUCKETS + min(pairs.bit_length(), REPEATS)] = True
        held = np.flatnonzero(seen)
        seen[held] = False
        yield held


def fit_svm(rows: list[np.ndarray], truth: np.ndarray, cost: float = 1.0, passes: int = 15,
            smoothing: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """A linear hinge-loss model by dual coordinate descent: weights, squared
    scales and bias.

    Indicators are scaled by the log ratio of how often each class has them.
    Each row is brought to unit length, so long texts weigh no more than short
    ones, and the weights returned include the scale.
    """
    counts = np.full((2, SIZE), smoothing)
    for row, y in zip(rows, truth):
        counts[int(y), row] += 1
    totals = [smoothing * 2 + (truth == k).sum() for k in (0, 1)]
    ratio = np.log((counts[1] / totals[1]) / (counts[0] / totals[0]))
    sign = np.where(truth, 1.0, -1.0)
    # The rarer class costs more, so both matter alike.
    most = cost * len(truth) / np.maximum(2 * np.where(truth, truth.sum(), (~truth).sum()), 1)
    weights, bias, dual = np.zeros(SIZE), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            row = rows[i]
            value = ratio[row]
            length = np.sqrt(value @ value) or 1.0
            slope = sign[i] * (weights[row] @ value / length + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[row] += step / length * value
                bias += step
                dual[i] = new
    return weights * ratio, ratio * ratio, bias


def _probability_line(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by logistic
    regression with Newton steps."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    # Targets just inside 0 and 1 keep the slope finite when classes are apart.
    target = np.where(truth, (truth.sum() + 1) / (truth.sum() + 2), 1 / ((~truth).sum() + 2))
    line = np.zeros(2)
    for _ in range(25):
        likely = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (likely * (1 - likely))[:, None]).T @ x + 1e-3 * np.eye(2)
        line += np.linalg.solve(curve, x.T @ (target - likely) - 1e-3 * line)
    return float(line[0]), float(line[1])


class QualityModel(NamedTuple):
    weights: np.ndarray   # for each bucket, its weight times its log-count ratio
    squares: np.ndarray   # for each bucket, the square of its log-count ratio
    bias: float
    line: tuple[float, float]

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row].sum() / (np.sqrt(self.squares[row].sum()) or 1.0) + self.bias)

    def score(self, column: pa.Array) -> np.ndarray:
        """For each text, the probability of good quality."""
        margins = np.array([self.margin(row) for row in _indicators(column)])
        return 1 / (1 + np.exp(-np.clip(self.line[0] * margins + self.line[1], -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000, id_column: str = "doc_id",
                text_column: str = "text") -> bytes:
    """Learns from at most ``sample`` documents of ``labels`` (id, 0 or 1)."""
    def fit(table: pa.Table) -> bytes:
        rows = list(_indicators(table.column("text").chunk(0)))
        truth = table.column("label").to_numpy() == 1
        weights, squares, bias = fit_svm(rows, truth)
        model = QualityModel(weights, squares, bias, (1.0, 0.0))
        line = _probability_line(np.array([model.margin(row) for row in rows]), truth)
        out = io.BytesIO()
        np.savez(out, weights=weights.astype(np.float32), squares=squares.astype(np.float32), bias=bias, line=line)
        return out.getvalue()

    return fit_in_one_task(labelled_sample(docs, labels, sample, id_column, text_column), fit)


def score_quality(docs: DataFrame, model: bytes, text_column: str = "text", column: str = "quality_score") -> DataFrame:
    """Adds ``quality_score``, the probability that a text is of good quality.

    A null text is scored as an empty one, which has no n-grams, so its score is
    that of the bias alone.  All rows and columns are kept; ``column`` names the
    new one, should the table have such a column.
    """
    if column in docs.columns:
        raise ValueError(f"column {column} exists already; choose another name")
    text = "__text"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not has_learned(model, batches):
            return
        held = np.load(io.BytesIO(model))
        fitted = QualityModel(held["weights"], held["squares"], float(held["bias"]), tuple(held["line"]))
        for batch in batches:
            for part in slices(batch, text):
                kept = [c for c in part.schema.names if c != text]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(fitted.score(part.column(text)))],
                                                 names=[*kept, column])

    return (docs.withColumn(text, F.coalesce(F.col(text_column), F.lit("")))
            .mapInArrow(score, StructType([*docs.schema.fields]).add(column, DoubleType())))

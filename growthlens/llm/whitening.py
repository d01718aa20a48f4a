"""Whitening of vectors: an eigendecomposition of their covariance that grows one
vector at a time, and the projection on it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from growthlens.session import scratch_path

BLOCK = 8192      # vectors reduced to a triangular factor before they update a spectrum
STEPS = 60        # at most, to find the eigenvalues after an update; most take six
EPS = np.finfo(float).eps


class Spectrum(NamedTuple):
    values: np.ndarray    # eigenvalues, rising
    vectors: np.ndarray   # unit eigenvectors, as columns

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(np.zeros(width), np.eye(width))

    def packed(self) -> bytes:
        return np.vstack([self.values, self.vectors]).tobytes()

    @classmethod
    def unpacked(cls, data: bytes, width: int) -> Spectrum:
        table = np.frombuffer(data).reshape(width + 1, width)
        return cls(table[0], table[1:])

    def add(self, z: np.ndarray) -> Spectrum:
        """The spectrum after adding ``z z'`` to the matrix.

        In the basis of the eigenvectors the new matrix is diagonal plus
        rank one, so its eigenvalues are the roots of the secular equation
        ``1 + sum(p**2 / (values - root)) = 0``, one between any two neighbours.
        Eigenvectors that ``z`` doesn't touch are deflated: they stay as they are.
        So do all but one of those that share an eigenvalue.
        """
        values, vectors = self.values, self.vectors.copy()
        p = z @ vectors
        length = float(p @ p)
        small = 8 * EPS * max(values[-1], length)
        if not length or not small:
            return self
        for a, b in _equal_ranges(values, small):
            # A reflection leaves only the first of equal eigenvectors touched.
            part = p[a:b]
            mirror = part.copy()
            mirror[0] += math.copysign(np.linalg.norm(part), part[0])
            if (size := float(mirror @ mirror)) > 0:
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror * (2 / size))
                p[a:b] -= mirror * (2 * float(part @ mirror) / size)
                p[a + 1:b] = 0
        live = np.abs(p) * math.sqrt(length) > small
        if not live.any():
            return self
        values = values.copy()
        values[live], turn = _secular(values[live], p[live])
        vectors[:, live] = vectors[:, live] @ turn
        order = np.argsort(values, kind="stable")
        return Spectrum(values[order], vectors[:, order])

    def merge(self, other: Spectrum) -> Spectrum:
        """The spectrum of the sum of both matrices, one eigenvector at a time."""
        rows = (other.vectors * np.sqrt(np.maximum(other.values, 0))).T
        return reduce(Spectrum.add, rows[np.any(rows != 0, axis=1)], self)


def _equal_ranges(values: np.ndarray, small: float) -> list[tuple[int, int]]:
    apart = np.flatnonzero(np.diff(values) > small) + 1
    ends = np.concatenate([[0], apart, [len(values)]])
    return [(int(a), int(b)) for a, b in zip(ends, ends[1:]) if b - a > 1]


def _secular(poles: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + p p'``, for rising poles
    and a ``p`` without zeros.

    Each root is found as its distance from the nearer pole, so that small
    distances keep their digits.  The eigenvectors are those of the ``p`` for
    which the found roots are exact, which keeps them orthogonal.
    """
    weight = p * p
    gap = np.append(np.diff(poles), weight.sum())
    middle = 1 + (weight / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    from_right = middle < 0
    from_right[-1] = False
    origin = np.where(from_right, np.append(poles[1:], poles[-1]), poles)
    away = poles - origin[:, None]
    low = np.where(from_right, -gap / 2, 0.0)
    high = np.where(from_right, 0.0, gap / 2)
    high[-1] = gap[-1]
    at = (low + high) / 2
    todo = np.arange(len(poles))
    for _ in range(STEPS):
        distance = away[todo] - at[todo, None]
        near = weight / distance
        value, slope = 1 + near.sum(axis=1), (near / distance).sum(axis=1)
        unsolved = np.abs(value) > 8 * EPS * (1 + np.abs(near).sum(axis=1) + np.abs(at[todo]) * slope)
        todo, value, slope = todo[unsolved], value[unsolved], slope[unsolved]
        if not len(todo):
            break
        here = at[todo]
        high[todo], low[todo] = np.where(value > 0, here, high[todo]), np.where(value > 0, low[todo], here)
        # Newton on the value times the distance, which is almost a line near the pole.
        line = value + here * slope
        to = here - here * value / np.where(line == 0, 1, line)
        inside = (low[todo] < to) & (to < high[todo])
        at[todo] = np.where(inside, to, (low[todo] + high[todo]) / 2)
    at = np.where(at == 0, np.where(from_right, -1, 1) * np.finfo(float).tiny, at)

    beyond = at[:, None] - away                       # root i minus pole j
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1.0)
    touched = np.copysign(np.sqrt(np.abs(np.prod(beyond / apart, axis=0))), p)
    turn = (touched / beyond).T
    return origin + at, turn / np.linalg.norm(turn, axis=0)


class Whitening(NamedTuple):
    count: int               # different vectors
    total: list              # their sum, exact for whole numbers
    values: np.ndarray       # variances along the components, falling
    vectors: np.ndarray      # components, as columns
    identity_error: float    # how far the whitened covariance is from the identity

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance along each component."""
        return self.values / (self.values.sum() or 1.0)

    @property
    def rank(self) -> int:
        """Components along which the vectors vary beyond rounding."""
        return int((self.values > 1e-12 * max(self.values[0], 0)).sum()) if len(self.values) else 0


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    held = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != math.inf))
    return F.coalesce(held & (F.size(vector) > 0), F.lit(False))


def _centred(column: pa.Array, count: int, total: np.ndarray) -> np.ndarray:
    """Vectors less their mean.  With whole numbers only the last division rounds."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return (rows * rows.dtype.type(count) - total.astype(rows.dtype)) / count


def _combine(parts: DataFrame, add: Callable[[list[bytes]], bytes]) -> bytes:
    """Combines one small value per partition, first in groups, as many as there
    are members in each, so that no task or driver sees the values of all."""
    groups = math.isqrt(max(parts.rdd.getNumPartitions() - 1, 0)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"value": [add(values) for values in batch.column("values").to_pylist()]})

    for key in (F.col("part") % groups, F.lit(0)):
        parts = (parts.groupBy(key.alias("part")).agg(F.collect_list("value").alias("values")).select("values")
                 .mapInArrow(run, "value binary").withColumn("part", F.monotonically_increasing_id()))
    row = parts.first()
    return bytes(row.value)


def _per_partition(rows: DataFrame, start: Callable[[], np.ndarray | Spectrum], step, pack) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                state = step(state, batch.column("vector").slice(at, BLOCK))
        yield pa.RecordBatch.from_pydict({"value": [pack(state)]})

    return rows.mapInArrow(run, "value binary").withColumn("part", F.spark_partition_id())


def _scatter(rows: DataFrame, count: int, total: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' coordinates in a basis, in one pass."""
    width = basis.shape[1]

    def step(state: np.ndarray, column: pa.Array) -> np.ndarray:
        placed = _centred(column, count, total) @ basis
        return state + placed.T @ placed

    parts = _per_partition(rows, lambda: np.zeros((width, width)), step, np.ndarray.tobytes)
    summed = _combine(parts, lambda values: sum(np.frombuffer(v) for v in values).tobytes())
    return np.frombuffer(summed).reshape(width, width) / count


def fit_whitening(vectors: DataFrame, components: int = 16, vector_column: str = "vector") -> Whitening | None:
    """Mean and principal components of the different vectors of a column.

    Each partition starts with an empty spectrum and adds its vectors, less the
    mean, by rank-one updates; a block of vectors is first reduced to the rows of
    its triangular factor, which have the same scatter.  The partitions' spectra
    are combined by further updates.  The result is exact up to accumulated
    rounding, which a last pass removes: it computes the covariance within the
    found basis (Rayleigh-Ritz) and turns the basis by the eigenvectors of that
    small matrix.  ``identity_error`` is measured on all vectors, along the
    first ``components`` that have any variance.

    Repeated vectors count once.  Vectors that are null or empty, or hold null or
    non-finite entries, don't count, nor do those of another length than most.
    Without any vector left the result is None.
    """
    rows = vectors.select(F.col(vector_column).alias("vector")).where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return None
    width = lengths.width
    folder = scratch_path(vectors.sparkSession, "whitening")
    rows.where(F.size("vector") == width).distinct().write.parquet(folder)
    rows = vectors.sparkSession.read.parquet(folder)

    exact = "decimal(38,0)" if rows.schema["vector"].dataType.elementType.typeName() in ("long", "integer", "short", "byte") else "double"
    sums = rows.agg(F.count(F.lit(1)), *(F.sum(F.col("vector")[i].cast(exact)) for i in range(width))).first()
    count, total = sums[0], [int(s) if exact != "double" else s for s in sums[1:]]
    mean_of = np.array(total)

    def grow(state: Spectrum, column: pa.Array) -> Spectrum:
        return reduce(Spectrum.add, np.linalg.qr(_centred(column, count, mean_of), mode="r"), state)

    parts = _per_partition(rows, lambda: Spectrum.empty(width), grow, Spectrum.packed)
    found = Spectrum.unpacked(_combine(parts, lambda values: reduce(
        Spectrum.merge, (Spectrum.unpacked(v, width) for v in values)).packed()), width)

    basis = np.linalg.qr(found.vectors[:, ::-1])[0]
    values, turn = np.linalg.eigh(_scatter(rows, count, mean_of, basis))
    model = Whitening(count, total, np.maximum(values[::-1], 0), basis @ turn[:, ::-1], 0.0)
    used = min(components, model.rank)
    if not used:
        return model
    white = _scatter(rows, count, mean_of, model.vectors[:, :used] / np.sqrt(model.values[:used]))
    return model._replace(identity_error=float(np.abs(white - np.eye(used)).max()))


def whiten(vectors: DataFrame, model: Whitening | None, components: int = 16, vector_column: str = "vector",
           column: str = "whitened") -> DataFrame:
    """Adds ``whitened``: a vector's coordinates along the first ``components``,
    each with mean 0 and variance 1 over the vectors that the model learned from.

    A coordinate along which those vectors don't vary is null.  Only vectors that
    ``fit_whitening`` would count are kept, repeated ones each; without a model
    none is.  Other columns stay as they are.
    """
    if column in vectors.columns:
        raise ValueError(f"column {column} exists already; choose another name")
    schema = StructType([*vectors.schema.fields]).add(column, ArrayType(DoubleType()))
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = len(model.total)
    kept, used = min(components, width), min(components, model.rank)
    scaled = model.vectors[:, :used] / np.sqrt(model.values[:used])
    count, total = model.count, np.array(model.total)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                placed = np.full((part.num_rows, kept), np.nan)
                placed[:, :used] = _centred(part.column(vector_column), count, total) @ scaled
                flat = pa.array(placed.ravel(), from_pandas=True)
                ends = pa.array(np.arange(part.num_rows + 1) * kept, pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, flat)], names=[*part.schema.names, column])

    held = usable(F.col(vector_column)) & (F.size(vector_column) == width)
    return vectors.where(held).mapInArrow(project, schema)


def whitened_components(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitens a table (vec_id, vector) of whole numbers and returns a row per vector
    and component, with the share of variance it explains.  ``deviation`` is the
    squared distance from the mean times the squared count, without rounding;
    the job fails if it outgrows 64 bits."""
    model = fit_whitening(vectors, components)
    found = whiten(vectors, model, components)
    if model is None:
        model = Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    total = F.array(*(F.lit(t).cast("long") for t in model.total)).cast("array<long>")
    off = F.zip_with("vector", total, lambda x, s: F.lit(model.count).cast("long") * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda so_far, d: so_far + d * d)
    explained = F.array(*(F.lit(float(e)) for e in model.explained[:components])).cast("array<double>")
    return (found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error")))

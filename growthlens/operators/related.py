"""The most similar others of every row, exactly, by the cosine of short vectors.

Directions are sorted along a curve that keeps neighbours together, and cut into
blocks.  A block's own rows bound how far the nearest of each row can be; only
blocks whose bounding box comes closer than that are asked as well.  Within a
block the same bound skips tiles of rows.  So the pairs compared grow with the
rows, not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096      # rows a block holds, more if there would be too many blocks
BLOCKS = 8192     # blocks at most; their boxes are sent to every task
TILE = 128        # rows compared with each other at once
DIGITS = 12       # directions that agree so far are one point


def nearest(asked: np.ndarray, points: np.ndarray, k: int, reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """For each asked row the squared distances and positions of its ``k`` nearest
    points (infinite where there are fewer), and the number of pairs compared.
    Points farther than the row's ``reach`` may be left out."""
    reach = np.full(len(asked), np.inf) if reach is None else reach
    best, at = np.full((len(asked), k), np.inf), np.zeros((len(asked), k), dtype=np.int64)
    cuts = np.arange(0, len(points), TILE)
    low, high = (f.reduceat(points, cuts) for f in (np.minimum, np.maximum)) if len(points) else (points, points)
    compared = 0
    for a in range(0, len(asked), TILE):
        x = asked[a:a + TILE]
        gap = (np.maximum(0, np.maximum(low - x.max(axis=0), x.min(axis=0) - high)) ** 2).sum(axis=1)
        for tile in np.argsort(gap, kind="stable"):
            if gap[tile] > np.minimum(best[a:a + TILE, -1], reach[a:a + TILE]).max():
                break
            y = points[cuts[tile]:cuts[tile] + TILE]
            far = ((x[:, None] - y) ** 2).sum(axis=2)
            compared += far.size
            far = np.hstack([best[a:a + TILE], far])
            place = np.hstack([at[a:a + TILE], np.broadcast_to(cuts[tile] + np.arange(len(y)), (len(x), len(y)))])
            keep = np.argsort(far, axis=1, kind="stable")[:, :k]
            best[a:a + TILE], at[a:a + TILE] = np.take_along_axis(far, keep, 1), np.take_along_axis(place, keep, 1)
    return best, at, compared


def _curve(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Place on a curve through space: the bits of all coordinates in turn."""
    width, bits = points.shape[1], 62 // points.shape[1]
    scaled = ((points - low) / np.where(high > low, high - low, 1) * (2 ** bits - 1)).astype(np.int64)
    return sum((scaled[:, d] >> bit & 1) << (bit * width + d) for bit in range(bits) for d in range(width))


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array(table.column("point").to_pylist())


def _found(nodes: pa.Array, best: np.ndarray, near: pa.Array, at: np.ndarray) -> pa.Table:
    some = np.isfinite(best)
    row = pa.array(np.repeat(np.arange(len(nodes)), some.sum(axis=1)))
    return pa.table({"node": nodes.take(row), "near": near.take(pa.array(at[some])), "far": best[some]})


def most_similar(vectors: DataFrame, k: int, id_col: str, vector_col: str = "vector") -> DataFrame:
    """``(id, rank, related_id, cosine)``: for each row the ``k`` others with the
    largest cosine, ties to the smaller id; all others, if there are fewer.

    Null vectors and those of length 0 have no direction and take no part.  Rows
    with one direction, such as copies of a text, are one point with all its ids,
    of which others need only the first few; ids are taken to be unique.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate(vector_col, F.lit(0.0), lambda so_far, x: so_far + x * x))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), length.alias("length")).where("length > 0")
            .select("id", F.transform("vector", lambda x: F.round(x / F.col("length"), DIGITS)).alias("point")))
    width = rows.select(F.size("point")).first()
    if width is None:
        kind = dict(vectors.dtypes)[id_col]
        return spark.createDataFrame([], f"{id_col} {kind}, rank int, related_id {kind}, cosine double")
    kind = dict(rows.dtypes)["id"]
    rows = rows.checkpoint()
    points = rows.groupBy("point").agg(F.min("id").alias("node")).select("node", "point").checkpoint()
    rows = rows.join(points, "point").select("id", "node")
    bounds = points.agg(F.count(F.lit(1)), *(f(F.col("point")[d]) for f in (F.min, F.max) for d in range(width[0]))).first()
    count, low, high = bounds[0], np.array(bounds[1:width[0] + 1]), np.array(bounds[width[0] + 1:])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_curve(values, low, high))], names=["node", "point", "curve"])

    blocks = min(-(-count // BLOCK), BLOCKS)
    points = (points.mapInArrow(placed, f"node {kind}, point array<double>, curve long").repartitionByRange(blocks, "curve", "node")
              .sortWithinPartitions("curve", "node").checkpoint().withColumn("block", F.spark_partition_id()).drop("curve"))
    boxes = points.groupBy("block").agg(*(f(F.col("point")[d]) for f in (F.min, F.max) for d in range(width[0]))).orderBy("block").collect()
    names, sides = np.array([b[0] for b in boxes]), np.array([b[1:] for b in boxes]).reshape(len(boxes), 2, -1)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of each point in its own block, and the blocks to ask."""
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        nodes, own, x = table.column("node").chunk(0), table.column("block")[0].as_py(), _matrix(table)
        best, at, _ = nearest(x, x, k + 1)
        found = _found(nodes, best, nodes, at)
        nothing = [pa.nulls(found.num_rows, t) for t in (pa.int32(), pa.list_(pa.float64()))]
        yield from found.append_column("block", nothing[0]).append_column("point", nothing[1]).to_batches()
        for a in range(0, len(x), TILE):
            part = x[a:a + TILE, None]
            gap = (np.maximum(0, np.maximum(sides[:, 0] - part, part - sides[:, 1])) ** 2).sum(axis=2)
            row, other = np.nonzero((gap <= best[a:a + TILE, -1:]) & (names != own))
            if len(row):
                asked = nodes.take(pa.array(a + row))
                yield pa.RecordBatch.from_arrays(
                    [asked, pa.nulls(len(row), asked.type), pa.array(best[a + row, -1]), pa.array(names[other], pa.int32()),
                     pa.array(x[a + row].tolist(), pa.list_(pa.float64()))], names=["node", "near", "far", "block", "point"])

    def across(asked: pa.Table, held: pa.Table) -> pa.Table:
        """The nearest points of a block to those that asked it, which come with
        the distance of the farthest they have.  Neighbours ask together."""
        if not asked.num_rows:
            return held.select(["node"]).slice(0, 0).append_column("near", held.column("node").slice(0, 0)).append_column("far", pa.array([], pa.float64()))
        asked, held = asked.combine_chunks(), held.combine_chunks()
        asked = asked.take(pa.array(np.argsort(_curve(_matrix(asked), low, high), kind="stable")))
        best, at, _ = nearest(_matrix(asked), _matrix(held), k + 1, asked.column("far").to_numpy())
        return _found(asked.column("node").chunk(0), best, held.column("node").chunk(0), at)

    found_schema = f"node {kind}, near {kind}, far double"
    first = points.mapInArrow(within, f"{found_schema}, block int, point array<double>").checkpoint()
    more = first.where("block is not null").groupBy("block").cogroup(points.groupBy("block")).applyInArrow(across, found_schema)
    place = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    few = rows.withColumn("place", place).where(F.col("place") <= k + 1).select(F.col("node").alias("near"), F.col("id").alias("related_id"))
    found = first.where("block is null").select("node", "near", "far").unionByName(more)
    found = (found.groupBy("node").agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "near"))), 1, k + 1).alias("near"))
             .select("node", F.explode("near").alias("near")).select("node", "near.near", (1 - F.col("near.far") / 2).alias("cosine")))
    # Per point, enough for each of its rows, which leave themselves out.
    lists = (found.join(few, "near").groupBy("node")
             .agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("cosine")).alias("order"), "related_id"))), 1, k + 1).alias("related")))
    own = F.filter("related", lambda x: x.related_id != F.col("id"))
    return (rows.join(lists, "node").select("id", F.posexplode(F.slice(own, 1, k)).alias("at", "related"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("rank"), "related.related_id", (-F.col("related.order")).alias("cosine")))

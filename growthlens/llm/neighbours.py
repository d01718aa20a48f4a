"""Approximate nearest neighbours: a neighbour graph by NN-descent, and greedy
search on it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F

from growthlens.llm.disk import Steps

BLOCK = 1024     # vectors compared with each other when the graph begins
PLANES = 24      # random planes that order vectors into blocks
NEAR = "array<struct<distance:double,id:long>>"
FEW = 0.02       # share of new neighbours in a round after which the graph is done
SAMPLE = 200     # queries compared with all vectors to measure recall
SHIPPED = 1 << 28   # bytes of vectors sent at once: to the groups of a round, or more, to a part of the index
PARTS = 8        # parts of the search's index, or more, and of the groups of a round
GROUPS = 8192    # groups in one part of a round, about
TOGETHER = 500   # groups whose pairs are held until the nearest are taken
HELD = 1 << 25   # bytes of vectors in one of these parts, about
RECALL = 0.95    # share of their true neighbours that the search must find


def _nearest(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of a few vectors the ids and distances of the k nearest others."""
    x = vectors.astype(np.float64)
    square = (x * x).sum(axis=1)
    gaps = square[:, None] + square - 2 * x @ x.T
    np.fill_diagonal(gaps, np.inf)
    k = min(k, len(ids) - 1)
    near = np.argpartition(gaps, k - 1, axis=1)[:, :k] if k < len(ids) - 1 else np.argsort(gaps, axis=1)[:, :k]
    return ids[near], np.sqrt(np.maximum(np.take_along_axis(gaps, near, axis=1), 0))


def _rows(ids: list[np.ndarray], near: list[np.ndarray], gaps: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum([n.shape[1] for n in near for _ in range(len(n))])]).astype(np.int32)
    flat = pa.StructArray.from_arrays([pa.array(np.concatenate([g.ravel() for g in gaps])),
                                       pa.array(np.concatenate([n.ravel() for n in near]))], names=["distance", "id"])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.ListArray.from_arrays(pa.array(ends), flat)],
                                      names=["node", "near"])


def _compare_blocks(k: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("node").to_numpy()
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            found = [(ids[a:a + BLOCK], *_nearest(ids[a:a + BLOCK], vectors[a:a + BLOCK], k))
                     for a in range(0, len(ids), BLOCK) if len(ids) - a > 1]
            if found:
                yield _rows(*map(list, zip(*found)))
    return compare


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of 32-bit floats, which Spark moves and groups faster
    than arrays.  The graph needs no more digits; the search has them all."""
    for batch in batches:
        if batch.num_rows:
            data = np.ascontiguousarray(batch.column("vector").flatten().to_numpy(), dtype=np.float32)
            ends = np.arange(batch.num_rows + 1) * (data.nbytes // batch.num_rows)
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("node"), packed], names=["node", "vector"])


def _compare_groups(k: int):
    """The members of each group are compared with each other, for all groups of a
    part at once.  Of the pairs, those within ``reach`` count, the distance of the
    farthest that a node has so far; each node gets its k nearest of the part."""
    def compare(groups: pa.Table, sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("id")
        ids, reach = sent.column("id").to_numpy(), sent.column("reach").to_numpy().copy()
        vectors = np.frombuffer(b"".join(sent.column("vector").to_pylist()), np.float32).reshape(len(ids), -1)
        members = groups.column("ids").combine_chunks()
        ends = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
        member = np.searchsorted(ids, members.flatten().to_numpy())
        pairs, gaps = np.empty(0, np.int64), np.empty(0)
        for some in range(0, groups.num_rows, TOGETHER):
            pairs, gaps = [pairs], [gaps]
            for a, b in zip(ends[some:some + TOGETHER], ends[some + 1:some + TOGETHER + 1]):
                group = member[a:b]
                x = vectors[group].astype(np.float64)
                square = (x * x).sum(axis=1)
                gap = np.sqrt(np.maximum(square[:, None] + square - 2 * x @ x.T, 0))
                np.fill_diagonal(gap, np.inf)
                i, j = np.nonzero(gap < reach[group, None])
                pairs.append(group[i] * len(ids) + group[j])
                gaps.append(gap[i, j])
            pairs, first = np.unique(np.concatenate(pairs), return_index=True)
            gaps = np.concatenate(gaps)[first]
            order = np.lexsort((gaps, pairs // len(ids)))
            pairs, gaps = pairs[order], gaps[order]
            node, begin, size = np.unique(pairs // len(ids), return_index=True, return_counts=True)
            held = np.arange(len(pairs)) - np.repeat(begin, size) < k
            full = size >= k
            reach[node[full]] = np.minimum(reach[node[full]], np.nextafter(gaps[begin[full] + k - 1], np.inf))
            pairs, gaps = pairs[held], gaps[held]
        node, size = np.unique(pairs // max(len(ids), 1), return_counts=True)
        flat = pa.StructArray.from_arrays([pa.array(gaps), pa.array(ids[pairs % max(len(ids), 1)])], names=["distance", "id"])
        return pa.table({"node": pa.array(ids[node]), "near": pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), flat)})
    return compare


def _best(node: np.ndarray, near: np.ndarray, gap: np.ndarray, k: int) -> pa.RecordBatch:
    """(node, near) with the k nearest different ids of each node."""
    order = np.lexsort((gap, near, node))
    node, near, gap = node[order], near[order], gap[order]
    new = np.ones(len(node), dtype=bool)
    new[1:] = (node[1:] != node[:-1]) | (near[1:] != near[:-1])
    node, near, gap = node[new], near[new], gap[new]
    order = np.lexsort((near, gap, node))
    node, near, gap = node[order], near[order], gap[order]
    names, first, size = np.unique(node, return_index=True, return_counts=True)
    held = np.arange(len(node)) - np.repeat(first, size) < k
    near, gap, size = near[held], gap[held], np.minimum(size, k)
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    flat = pa.StructArray.from_arrays([pa.array(gap), pa.array(near)], names=["distance", "id"])
    return pa.RecordBatch.from_arrays([pa.array(names), pa.ListArray.from_arrays(pa.array(ends), flat)], names=["node", "near"])


def _merged(rows: DataFrame, k: int) -> DataFrame:
    """The k nearest of all that were found for a node."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            flat = near.flatten()
            node = np.repeat(batch.column("node").to_numpy(), near.value_lengths().to_numpy())
            yield _best(node, flat.field("id").to_numpy(), flat.field("distance").to_numpy(), k)

    return (rows.groupBy("node").agg(F.flatten(F.collect_list("near")).alias("near"))
            .mapInArrow(merge, f"node long, near {NEAR}"))


def neighbour_graph(nodes: DataFrame, k: int = 40, orders: int = 4) -> DataFrame:
    """(node, near): about the k nearest others of each (node, vector).

    It begins with blocks of vectors that lie on the same side of random planes,
    in several orders.  Where more than a block do, as in a dense cluster, they
    are sorted along a random direction, another one in each order.  Then, in each round, nodes that share a neighbour (near
    it, or it near them) are compared with each other.  Links back to a node
    that many are near count for its k nearest of these; every node keeps its
    own list, so none is left out.  Rounds end when few neighbours are new.
    A round deals the groups over parts.  A vector goes once to each part that
    needs it, and comes back with one list from there, however many groups it is
    in.  The parts take turns, so that the disk holds the vectors of a few.
    """
    first = nodes.select(F.size("vector")).first()
    planes = np.random.default_rng(0).standard_normal((orders, PLANES + 1, first[0] if first else 1))
    found = []
    for order in planes:
        def place(batches: Iterator[pa.RecordBatch], order=order) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                along = vectors @ order.T
                sides = (along[:, :PLANES] > 0) @ (1 << np.arange(PLANES, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides), pa.array(along[:, PLANES])],
                                                 names=["node", "vector", "side", "along"])
        found.append(nodes.mapInArrow(place, "node long, vector array<double>, side long, along double")
                     .repartitionByRange("side", "along", "node").sortWithinPartitions("side", "along", "node").select("node", "vector")
                     .mapInArrow(_compare_blocks(k), f"node long, near {NEAR}"))
    graph = found[0]
    for more in found[1:]:
        graph = graph.unionByName(more)
    steps = Steps(nodes.sparkSession, "graph")
    graph = steps.store(_merged(graph, k))
    packed = nodes.mapInArrow(_packed, "node long, vector binary").checkpoint()
    while True:
        last = graph
        links = last.select("node", F.explode("near").alias("near")).select("node", "near.id", "near.distance")
        back = (links.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("distance", "node")))
                .where(F.col("place") <= k).select(F.col("id").alias("node"), F.col("node").alias("id")))
        members = steps.store(links.select("node", "id").unionByName(back).unionByName(nodes.select("node", F.col("node").alias("id")))
                              .groupBy("node").agg(F.collect_set("id").alias("ids")))
        full = F.when(F.size("near") == k, F.element_at("near.distance", -1))
        reached = (packed.join(last, "node", "left")
                   .select(F.col("node").alias("id"), F.coalesce(full, F.lit(float("inf"))).alias("reach"), "vector"))
        count, sent = members.agg(F.count("*"), F.sum(F.size("ids"))).first()
        parts = max(PARTS, count // GROUPS + 1)
        size = 4 * planes.shape[2]
        turns = min(parts, min(sent or 0, count * parts) * size // max(SHIPPED, 2 * count * size) + 1)
        dealt = members.select(F.pmod(F.xxhash64("node"), F.lit(parts)).alias("part"), "ids")
        for turn in range(turns):
            groups = dealt.where(F.col("part") % turns == turn)
            needed = groups.select(F.col("part").alias("to"), F.explode("ids").alias("id")).distinct().join(reached, "id")
            found = (groups.repartition(4 * parts, "part").groupBy("part").cogroup(needed.groupBy("to"))
                     .applyInArrow(_compare_groups(k), f"node long, near {NEAR}"))
            graph = steps.store(_merged(graph.unionByName(found), k))
        before = last.select("node", F.col("near.id").alias("last"))
        new, held = graph.join(before, "node").agg(F.sum(F.size(F.array_except("near.id", "last"))), F.sum(F.size("near"))).first()
        steps.delete_all_but_last()
        if (new or 0) <= FEW * (held or 0):
            return graph


class Index(NamedTuple):
    """What a search needs of all nodes, in parts that one task can hold: rows of
    (part, links, first, second), packed.  Without ``links`` these are nodes and
    their vectors; with it, the two ends of links that lead to nodes of the part."""

    rows: DataFrame
    parts: int


def _dealt(parts: int, node: np.ndarray, first: np.ndarray, second: np.ndarray, links: bool) -> pa.RecordBatch:
    """One row for each part that some of the nodes belong to."""
    part = ((node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    names, begins = np.unique(part[order], return_index=True)
    places = np.split(order, begins[1:]) if len(order) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(names), pa.array([links] * len(names), pa.bool_()), pa.array([first[p].tobytes() for p in places], pa.binary()),
         pa.array([second[p].tobytes() for p in places], pa.binary())], names=["part", "links", "first", "second"])


def search_index(nodes: DataFrame, graph: DataFrame) -> Index:
    """The (node, vector) rows and the links of their graph, dealt over parts by
    the node that a link leads to.  It stays on the executors' disks until
    ``rows`` is unpersisted."""
    count, length = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    parts = max(PARTS, count * (length or 0) * 8 // HELD + 1)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("node").to_numpy()
                yield _dealt(parts, ids, ids, batch.column("vector").flatten().to_numpy().reshape(len(ids), -1), False)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            ids = near.flatten().field("id").to_numpy()
            yield _dealt(parts, ids, np.repeat(batch.column("node").to_numpy(), near.value_lengths().to_numpy()), ids, True)

    schema = "part long, links boolean, first binary, second binary"
    rows = nodes.select("node", "vector").mapInArrow(vectors, schema).unionByName(graph.select("node", "near").mapInArrow(links, schema))
    return Index(rows.repartition(4 * parts, "part").sortWithinPartitions("part").persist(StorageLevel.DISK_ONLY), parts)


def _look_around(keep: int):
    """For each query the nearest nodes of one part that its ``front`` links to."""
    def unpacked(rows: pa.Table, column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(column).to_pylist()), kind)

    def look(index: pa.Table, asked: pa.Table) -> pa.Table:
        query, near, gaps = [], [], []
        if index.num_rows and asked.num_rows:
            held, links = index.filter(pc.invert(index.column("links"))), index.filter(index.column("links"))
            ids = unpacked(held, "first", np.int64)
            order = np.argsort(ids)
            # One row for each dimension, so that sums run in the order of the dimensions.
            vectors = np.ascontiguousarray(unpacked(held, "second", np.float64).reshape(len(ids), -1)[order].T)
            ids = ids[order]
            source, target = unpacked(links, "first", np.int64), np.searchsorted(ids, unpacked(links, "second", np.int64))
            order = np.argsort(source, kind="stable")
            source, target = source[order], target[order]
            fronts = asked.column("front").combine_chunks()
            ends = np.concatenate([[0], np.cumsum(fronts.value_lengths().to_numpy())])
            front = fronts.flatten().to_numpy()
            begin, end = np.searchsorted(source, front), np.searchsorted(source, front, side="right")
            wanted = asked.column("vector").combine_chunks().flatten().to_numpy().reshape(asked.num_rows, -1)
            for i, (name, reach) in enumerate(zip(asked.column("query").to_pylist(), asked.column("reach").to_pylist())):
                some = [target[a:b] for a, b in zip(begin[ends[i]:ends[i + 1]], end[ends[i]:ends[i + 1]]) if a < b]
                if not some:
                    continue
                seen = np.unique(np.concatenate(some))
                gap = np.sqrt(((vectors[:, seen] - wanted[i][:, None]) ** 2).sum(axis=0))
                seen, gap = seen[gap <= reach], gap[gap <= reach]
                best = np.lexsort((seen, gap))[:keep]
                query.append(name)
                near.append(ids[seen[best]])
                gaps.append(gap[best])
        ends = np.concatenate([[0], np.cumsum([len(n) for n in near])]).astype(np.int32)
        flat = pa.StructArray.from_arrays([pa.array(np.concatenate([np.empty(0), *gaps])),
                                           pa.array(np.concatenate([np.empty(0, np.int64), *near]))], names=["distance", "id"])
        return pa.table({"query": pa.array(query, pa.int64()), "near": pa.ListArray.from_arrays(pa.array(ends), flat)})
    return look


def search(queries: DataFrame, index: Index, k: int, width: int) -> DataFrame:
    """(query, near): for each (query, vector), a node itself, the k nearest nodes
    found, itself included.

    The search holds the best nodes seen, looks at the neighbours of the best
    ``width`` of them, each once, and ends when all of these are done.  In each
    step a query goes once to every part of the index, which measures all of its
    nodes that the query has to look at and returns the best, so no row is made
    for a single pair.
    """
    keep = max(k, width)
    best = F.slice("near.id", 1, width)
    reach = F.when(F.size("near") == keep, F.element_at("near.distance", -1)).otherwise(float("inf"))
    state = queries.select("query", "vector", F.array(F.struct(F.lit(0.0).alias("distance"), F.col("query").alias("id"))).alias("near"),
                           F.array().cast("array<long>").alias("done")).checkpoint()
    count, length = state.agg(F.count("*"), F.max(F.size("vector"))).first()
    turns = count * ((length or 0) + width) * 8 // SHIPPED + 1
    while True:
        front = (state.select("query", "vector", F.array_except(best, "done").alias("front"), reach.alias("reach"))
                 .where(F.size("front") > 0))
        if front.isEmpty():
            return state.select("query", F.slice("near", 1, k).alias("near"))
        sent = front.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index.parts - 1).cast("long"))))
        answers = [index.rows.groupBy("part").cogroup(sent.where(F.pmod(F.xxhash64("query"), F.lit(turns)) == turn).groupBy("part"))
                   .applyInArrow(_look_around(keep), f"query long, near {NEAR}") for turn in range(turns)]
        more = reduce(DataFrame.unionByName, answers).groupBy("query").agg(F.flatten(F.collect_list("near")).alias("more"))
        both = F.when(F.col("more").isNull(), F.col("near")).otherwise(F.array_union("near", "more"))
        state = (state.join(more, "query", "left")
                 .select("query", "vector", F.slice(F.array_sort(both), 1, keep).alias("near"), F.array_union("done", best).alias("done"))
                 .checkpoint())


def _true_distances(queries: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """(query, nearest): the k lowest distances of a few (query, vector) to all nodes."""
    few = queries.select("query", "vector").collect()
    names, asked = np.array([q.query for q in few], dtype=np.int64), [np.array(q.vector) for q in few]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = np.full((len(asked), k), np.inf)
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                for i, x in enumerate(asked):
                    gaps = np.sqrt(((vectors - x) ** 2).sum(axis=1))
                    lowest[i] = np.partition(np.concatenate([lowest[i], gaps]), k - 1)[:k]
        some = np.isfinite(lowest)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, k)[some.ravel()]), pa.array(lowest[some])], names=["query", "distance"])

    return (nodes.select("vector").mapInArrow(compare, "query long, distance double")
            .groupBy("query").agg(F.slice(F.sort_array(F.collect_list("distance")), 1, k).alias("nearest")))


def recall(near: DataFrame, true: DataFrame) -> float:
    """Share of the true neighbours, other than the query itself, that were found."""
    reach = F.element_at("nearest", -1) * (1 + 1e-9)
    hits = F.size(F.filter("near", lambda x: x.distance <= reach))
    found, all_ = true.join(near, "query").agg(F.sum(F.least(hits, F.size("nearest")) - 1), F.sum(F.size("nearest") - 1)).first()
    return found / all_ if all_ else 1.0


def search_width(queries: DataFrame, nodes: DataFrame, index: Index, k: int) -> int:
    """The width at which the search finds enough of the true neighbours of a
    bounded sample of the queries, which are compared with all nodes."""
    sample = queries.orderBy(F.xxhash64("query")).limit(SAMPLE).checkpoint()
    true = _true_distances(sample, nodes, k).checkpoint()
    width, most = 48, nodes.count()
    while width < most and recall(search(sample, index, k, width), true) < RECALL:
        width *= 2
    return width


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each id of ``queries`` the k nearest
    other rows found, by Euclidean distance, ties to the smaller id.

    Every vector is in the index.  Equal vectors are one node of the graph, and
    their ids come back at the end, so copies in any number neither fill the
    lists nor get lost.  The search is as wide as a sample of the queries needs
    to find 95% of its true neighbours.

    Vectors that are null, zero, or hold null or non-finite values take no part,
    nor do those of another length than most have.  Of rows that
    repeat an id, the smallest vector counts.  Queries without a usable vector
    give no rows; with fewer than k others, all come back.
    """
    usable = (F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & usable).groupBy("id").agg(F.min("vector").alias("vector")).checkpoint())
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0
    rows = rows.where(F.size("vector") == length)
    nodes = rows.groupBy("vector").agg(F.min("id").alias("node")).select("node", "vector").checkpoint()
    member = rows.join(nodes, "vector").select("id", "node").checkpoint()
    index = search_index(nodes, neighbour_graph(nodes))

    asked = member.join(queries.select(F.col(id_column).cast("long").alias("id")).distinct(), "id", "left_semi")
    starts = asked.select("node").distinct().join(nodes, "node").select(F.col("node").alias("query"), "vector")
    width = search_width(starts, nodes, index, k + 1)
    near = search(starts, index, k + 1, width).select("query", F.explode("near").alias("near"))
    index.rows.unpersist()
    first = (member.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("id")))
             .where(F.col("place") <= k + 1).drop("place"))
    pairs = (asked.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(near, "query")
             .select("query_id", F.col("near.id").alias("node"), F.col("near.distance").alias("score"))
             .join(first, "node").where("id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")

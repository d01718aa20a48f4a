"""Stored steps leave no shuffle files behind, and jobs in parts lose nothing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from growthlens.llm import neighbours
from growthlens.llm.disk import CLEANUP, Steps


def _shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(k).getName().startswith("shuffle_") for k in range(files.size()))


def test_a_stored_step_has_no_shuffle_files(spark):
    steps, before, setting = Steps(spark, "steps"), _shuffle_files(spark), spark.conf.get(CLEANUP, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    first = steps.store(counts)
    assert _shuffle_files(spark) <= before and spark.conf.get(CLEANUP, None) == setting
    second = steps.store(first.where("k < 3"))
    steps.delete_all_but_last()
    assert sorted(r.k for r in second.collect()) == [0, 1, 2]


def test_a_graph_built_in_parts_finds_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHIPPED", 1 << 16)
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    x = np.random.default_rng(5).normal(size=(300, 6))
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, vector array<double>").checkpoint()
    found = {r.node: [n.id for n in r.near] for r in neighbours.neighbour_graph(nodes, k=10).collect()}
    far = np.linalg.norm(x[:, None] - x, axis=2)
    np.fill_diagonal(far, np.inf)
    true = np.argsort(far, axis=1)[:, :10]
    assert len(found) == 300 and all(len(set(near) - {i}) == 10 for i, near in found.items())
    assert np.mean([len(set(found[i]) & set(true[i])) for i in range(300)]) > 9


def test_a_node_in_many_groups_gets_one_list_from_a_part(monkeypatch):
    monkeypatch.setattr(neighbours, "TOGETHER", 7)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 6)).astype(np.float32)
    groups = [sorted(rng.choice(60, 12, replace=False).tolist()) for _ in range(50)]
    reach = np.where(np.arange(60) % 3 == 0, 2.5, np.inf)
    sent = pa.table({"id": [10 * i for i in range(60)], "reach": reach, "vector": pa.array([v.tobytes() for v in x], pa.binary())})
    dealt = pa.table({"ids": pa.array([[10 * i for i in g] for g in groups], pa.list_(pa.int64()))})
    found = neighbours._compare_groups(5)(dealt, sent).to_pylist()
    far = np.linalg.norm(x[:, None].astype(float) - x, axis=2)
    met = {i: {j for g in groups if i in g for j in g if j != i and far[i, j] < reach[i]} for i in range(60)}
    expected = [(10 * i, [10 * j for j in sorted(near, key=lambda j: far[i, j])[:5]]) for i, near in met.items() if near]
    assert [(r["node"], [n["id"] for n in r["near"]]) for r in found] == expected


def _plain_search(x: np.ndarray, graph: dict[int, list[int]], query: int, k: int, width: int) -> list[int]:
    far = np.linalg.norm(x - x[query], axis=1)
    near, done = [query], set()
    while front := set(near[:width]) - done:
        done |= front
        near = sorted({*near, *(j for i in front for j in graph[i])}, key=lambda i: (far[i], i))[:max(k, width)]
    return near[:k]


def test_a_search_makes_one_row_for_a_query_and_part(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "HELD", 1 << 11)
    monkeypatch.setattr(neighbours, "SHIPPED", 1 << 11)
    answered = spark.sparkContext.accumulator(0)
    look_around = neighbours._look_around

    def counted(keep):
        look = look_around(keep)

        def count(index, asked):
            answer = look(index, asked)
            answered.add(max(0, answer.num_rows - asked.num_rows))
            return answer
        return count

    monkeypatch.setattr(neighbours, "_look_around", counted)
    x = np.random.default_rng(8).normal(size=(400, 6))
    far = np.linalg.norm(x[:, None] - x, axis=2)
    links = {i: [int(j) for j in np.argsort(far[i])[1:7]] for i in range(400)}
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, vector array<double>")
    graph = spark.createDataFrame([(i, [(float(far[i, j]), j) for j in near]) for i, near in links.items()],
                                  f"node long, near {neighbours.NEAR}")
    index = neighbours.search_index(nodes, graph)
    queries = nodes.where("node % 20 = 0").withColumnRenamed("node", "query")
    found = {r.query: [n.id for n in r.near] for r in neighbours.search(queries, index, 5, 12).collect()}
    index.rows.unpersist()
    assert index.parts > neighbours.PARTS and answered.value == 0
    assert found == {q: _plain_search(x, links, q, 5, 12) for q in range(0, 400, 20)}

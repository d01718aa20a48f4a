"""Bounded samples of labelled documents for fitting a model in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from growthlens.llm.memory import release


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, text, label) of at most ``limit`` documents, as many of each class
    as there are up to an equal share, chosen by a hash of their ids so that
    reruns agree.

    ``labels`` holds (id, label); null ids and labels don't count, and of
    repeated ids the largest label does.  Only the chosen ids are sent to the
    scan of the texts, and their number is bounded.
    """
    known = (labels.toDF("id", "label").where("id is not null and label is not null")
             .groupBy("id").agg(F.max("label").alias("label")))
    classes = [row.label for row in known.select("label").distinct().collect()]
    if not classes:
        raise ValueError("no labelled documents to learn from")
    chosen = reduce(DataFrame.unionByName, (
        known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max(1, limit // len(classes)))
        for label in sorted(classes)))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Runs ``fit`` on the whole of a bounded sample in one task and returns the
    packed model; an empty one if the sample has no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows).combine_chunks().sort_by([("id", "ascending"), ("text", "ascending")])
            yield pa.RecordBatch.from_pydict({"model": [fit(table)]})
            del rows, table
        release()

    row = sample.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(row.model) if row else b""


def has_learned(model: bytes, batches: Iterator[pa.RecordBatch]) -> bool:
    """Whether a model can score.  One that saw no documents can't, which is an
    error only if there are some to score."""
    if not model and any(batch.num_rows for batch in batches):
        raise ValueError("no document with a label to learn from")
    return bool(model)

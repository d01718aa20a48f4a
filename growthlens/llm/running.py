"""Running totals over a whole table in a global order, without one task ever
seeing all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructType


def running_total(df: DataFrame, order: list[Column], value: str, total: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` over all rows up to and including
    this one in the given order.

    Rows are range-partitioned and sorted, and that layout is checkpointed, so
    the sums of whole partitions (one number each, all that reaches the
    driver) stay true if an executor is lost.  ``order`` should end in a unique
    column: only then are the totals the same on every run, and only then can a
    frequent value be spread over partitions.  An empty table stays empty.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part = "__partition"
    placed = placed.withColumn(part, F.spark_partition_id())
    sums = dict(placed.groupBy(part).agg(F.sum(value)).collect())
    before, so_far = {}, 0
    for k in sorted(sums):
        before[k] = so_far
        so_far += sums[k] or 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if so_far is None:
                so_far = before[batch.column(part)[0].as_py()]
            running = so_far + np.cumsum(batch.column(value).to_numpy(zero_copy_only=False))
            so_far = int(running[-1])
            columns = [c for c in batch.schema.names if c != part]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(running, pa.int64())],
                                             names=[*columns, total])

    return placed.mapInArrow(add, StructType([*df.schema.fields]).add(total, LongType()))

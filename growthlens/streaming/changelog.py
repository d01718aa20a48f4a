"""An idempotent, durable sink for streaming aggregates in update mode.

File sinks only append, so a running total cannot be updated in place.  Each
micro-batch of an ``update``-mode aggregation holds the new value of every key
it touched; the sink writes those rows to a fresh folder
``<table>/batch_id=<id>/attempt=<unique>``.  Nothing is ever overwritten: a
micro-batch replayed after a failure recomputes the same values from the
checkpointed state, so a second attempt only repeats identical rows, and a
failed attempt leaves no committed files.  The current table is, per key, the
value from the latest batch that touched it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangelogSink:
    """``foreachBatch`` target writing one folder per micro-batch."""

    def __init__(self, table_path: str):
        self.table_path = table_path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(
            f"{self.table_path}/batch_id={batch_id}/attempt={attempt}")


def current_values(spark: SparkSession, table_path: str, keys: list[str],
                   value: str, schema: str) -> DataFrame:
    """Per key, the value written by the latest micro-batch; empty (with
    ``schema``) before the first batch has been committed."""
    try:
        log = spark.read.parquet(table_path)
    except Exception as err:  # no batch committed yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return log.groupBy(*keys).agg(F.max_by(value, F.col("batch_id")).alias(value))

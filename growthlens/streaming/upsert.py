"""Merging activity batches into a stored totals table, exactly once.

The table is split by a hash of the user into a fixed number of parts and lives
under one root folder:

* ``data/<unique>/part=<k>``: the complete totals of part ``k`` after one commit;
* ``log``: one row per commit, ``(version, batch_id, folder, parts, n_parts)``.

A part is current in the latest commit that wrote it.  Applying a batch counts
it per ``(user_id, kind)``, reads only the parts that its users fall into, adds
the counts, writes these parts to a new folder and only then appends its log
row.  So a batch costs what it touches, not what the table holds.  A batch whose
id is already in the log changes nothing; a crash before the log row is written
leaves an unreferenced folder and the retry writes a new one, so no folder is
ever overwritten.  One job at a time may apply batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators.activity import activity_totals
from growthlens.session import scratch_path
from growthlens.sources.activity import activity_rows

TOTALS_SCHEMA = "user_id string, kind string, n bigint"
LOG_SCHEMA = "version bigint, batch_id string, folder string, parts array<int>, n_parts int"


class TotalsTable:
    """``n_parts`` holds for a new table; an existing one keeps its own."""

    def __init__(self, spark: SparkSession, root: str, n_parts: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_parts = n_parts

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def _current(self, log: DataFrame) -> dict[int, str]:
        """The path of each part; at most ``n_parts`` rows reach the driver."""
        latest = (log.select("version", "folder", F.explode("parts").alias("part"))
                  .groupBy("part").agg(F.max_by("folder", "version").alias("folder")))
        return {r.part: f"{self.root}/data/{r.folder}/part={r.part}" for r in latest.collect()}

    def _totals(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        return self._totals(list(self._current(self._log()).values()))

    def apply(self, batch_id: str, activity: DataFrame) -> bool:
        """Adds the batch's rows per user and kind; False if already applied."""
        log = self._log()
        last = log.agg(F.max("version").alias("version"), F.max("n_parts").alias("n_parts"),
                       F.coalesce(F.bool_or(F.col("batch_id") == batch_id), F.lit(False)).alias("applied")).first()
        if last.applied:
            return False
        n_parts, version = last.n_parts or self.n_parts, (last.version or 0) + 1
        part = F.pmod(F.xxhash64("user_id"), F.lit(n_parts)).cast("int").alias("part")

        counts = activity_totals(activity).select("user_id", "kind", "n").checkpoint()
        parts = sorted(r.part for r in counts.select(part).distinct().collect())
        folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
        if parts:
            current = self._current(log)
            merged = (self._totals([current[k] for k in parts if k in current]).unionByName(counts)
                      .groupBy("user_id", "kind").agg(F.sum("n").cast("bigint").alias("n")))
            # Few files a part, while a large part is still written by several tasks.
            (merged.select("*", part).hint("rebalance", "part")
             .write.mode("errorifexists").partitionBy("part").parquet(f"{self.root}/data/{folder}"))
        (self.spark.createDataFrame([(version, batch_id, folder, parts, n_parts)], LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/log"))
        return True


def incremental_activity_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Applies the activity of the first half of 2015 (and undated rows), then
    the rest, then the rest again; the stored totals count each batch once."""
    root = root or scratch_path(spark, "activity-totals")
    table = TotalsTable(spark, root)
    rows = activity_rows(spark, data_dir)
    first_half = F.col("day").isNull() | (F.col("day") < "2015-07-01")
    table.apply("until-2015-06", rows.filter(first_half))
    table.apply("from-2015-07", rows.filter(~first_half))
    table.apply("from-2015-07", rows.filter(~first_half))
    return table.read()

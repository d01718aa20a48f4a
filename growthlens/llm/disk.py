"""Disk space of jobs with many steps."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from growthlens.session import scratch_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_shuffle_files(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files behind results that are stored by now.
    It does so once the driver's garbage is collected, which may otherwise be
    long after the disks are full."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(rows: DataFrame) -> DataFrame:
    """The rows as a checkpoint, without the shuffle files behind them."""
    rows = rows.checkpoint()
    free_shuffle_files(rows.sparkSession)
    return rows


@contextmanager
def _cleanup(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of a query as soon as it ends.  Only for
    writes: what is run again would miss them."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


class Steps:
    """Tables of a job's steps, written to the shared folder and read back, so that
    the disk holds the shuffle files of one step at a time."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.folders = spark, name, []

    def store(self, rows: DataFrame) -> DataFrame:
        folder = scratch_path(self.spark, self.name)
        with _cleanup(self.spark):
            rows.write.option("compression", "zstd").parquet(folder)
        self.folders.append(folder)
        free_shuffle_files(self.spark)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def delete_all_but_last(self) -> None:
        """Deletes the tables that the last one was made of."""
        for folder in self.folders[:-1]:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self.folders = self.folders[-1:]

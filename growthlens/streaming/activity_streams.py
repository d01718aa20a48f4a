"""Activity aggregates maintained by Structured Streaming.

The logs are read as file streams with their declared schemas.  Each job is a
stateful aggregation in ``update`` mode whose state lives in the checkpoint,
written through the idempotent changelog sink, so a stopped query restarted
on the same checkpoint continues where it stopped: files already read are not
read again and a micro-batch interrupted half-way is replayed, replacing its
own partial output.  Late rows are counted however late (there is no
watermark: the totals are kept for ever, one state row per key).

The aggregation keys are fine enough (user and kind, user and day, user and
month) that even the busiest account spreads over many state rows, and the
per-trigger partial aggregation combines its rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.periods import month_number
from growthlens.session import scratch_path
from growthlens.sources.activity import SOURCES, normalize_log
from growthlens.sources.tables import SCHEMAS, read_table, table_path
from growthlens.streaming.changelog import ChangelogSink, current_values


def log_stream(spark: SparkSession, folder: str, source: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One log read as a stream of the new files arriving in ``folder``
    (only those matching ``file_glob`` when given), projected to activity
    rows."""
    reader = spark.readStream.schema(SCHEMAS[source])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalize_log(reader.parquet(folder), source)


def activity_stream(spark: SparkSession, folders: dict[str, tuple[str, str | None]],
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The union of the given logs as one stream; ``folders`` maps a log name
    to ``(folder, file glob or None)``."""
    streams = [log_stream(spark, folder, source, glob, max_files_per_trigger)
               for source, (folder, glob) in folders.items()]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def run_to_end(aggregate: DataFrame, table_path: str, checkpoint: str, name: str) -> None:
    """Processes everything available now, then stops (``availableNow``)."""
    query = (aggregate.writeStream
             .queryName(name)
             .outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(ChangelogSink(table_path))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {name} failed") from None


def totals_aggregate(stream: DataFrame) -> DataFrame:
    return stream.groupBy("user_id", "kind").agg(F.count(F.lit(1)).alias("n"))


def daily_views_aggregate(stream: DataFrame) -> DataFrame:
    return (stream.filter((F.col("kind") == "browse") & F.col("day").isNotNull())
            .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n")))


def monthly_posts_aggregate(stream: DataFrame, year: str = "2015") -> DataFrame:
    return (stream.filter((F.col("kind") == "post") & (F.substring("month", 1, 4) == year))
            .groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n")))


def totals_table(spark: SparkSession, table: str) -> DataFrame:
    return current_values(spark, table, ["user_id", "kind"], "n",
                          "user_id string, kind string, n bigint")


def active_days_table(spark: SparkSession, table: str, min_events: int = 4) -> DataFrame:
    days = current_values(spark, table, ["user_id", "day"], "n", "user_id string, day string, n bigint")
    return (days.filter(F.col("n") >= min_events).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("active_days")))


def monthly_series_table(spark: SparkSession, table: str) -> DataFrame:
    months = current_values(spark, table, ["user_id", "month"], "n",
                            "user_id string, month string, n bigint")
    m = month_number("month")
    counts = [F.coalesce(F.sum(F.when(m == i, F.col("n"))), F.lit(0)) for i in range(1, 13)]
    return months.groupBy("user_id").agg(F.array(*counts).cast("array<bigint>").alias("months"))


def _paths(spark: SparkSession, data_dir: str, sources) -> dict[str, tuple[str, None]]:
    """Each log's table, one file or a folder of part files: a file stream reads
    both where its path is a pattern.  A missing table raises here, as a pattern
    without a match would read as an empty one."""
    for source in sources:
        read_table(spark, data_dir, source)
    return {s: (table_path(data_dir, s).removesuffix("t") + "[t]", None) for s in sources}


def _run_twice(spark: SparkSession, build, work: str, name: str) -> str:
    """Runs the query to the end, then restarts it on the same checkpoint;
    the restart finds nothing new and must change nothing."""
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    for _ in range(2):
        run_to_end(build(), table, checkpoint, name)
    return table


def stream_activity_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-user activity counts by kind from the four logs read as streams."""
    work = work_dir or scratch_path(spark, "stream-totals")
    paths = _paths(spark, data_dir, SOURCES)
    table = _run_twice(spark, lambda: totals_aggregate(activity_stream(spark, paths)), work,
                       "activity_totals")
    return totals_table(spark, table)


def stream_active_browse_days(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Days with four or more page views per user, from the browse log stream."""
    work = work_dir or scratch_path(spark, "stream-browse-days")
    paths = _paths(spark, data_dir, ["browse_log"])
    table = _run_twice(spark, lambda: daily_views_aggregate(activity_stream(spark, paths)), work,
                       "active_browse_days")
    return active_days_table(spark, table)


def stream_monthly_post_series(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Twelve monthly post counts of 2015 per user, from the post log stream."""
    work = work_dir or scratch_path(spark, "stream-post-series")
    paths = _paths(spark, data_dir, ["post_log"])
    table = _run_twice(spark, lambda: monthly_posts_aggregate(activity_stream(spark, paths)), work,
                       "monthly_post_series")
    return monthly_series_table(spark, table)

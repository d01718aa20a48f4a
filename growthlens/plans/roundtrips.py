"""Write-then-read jobs for the dense labelled lines and the monthly series
text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators.activity import monthly_series
from growthlens.operators.profile import FEATURE_COLUMNS
from growthlens.plans.profiles import user_feature_table
from growthlens.session import scratch_path
from growthlens.sources.activity import activity_rows
from growthlens.sources.textformats import (read_dense_lines, read_series_lines, write_dense_lines,
                                            write_series_lines)


def dense_lines_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 93-feature rows with growth, written as ``growth, f1 ... f93`` and
    read back as ``(label, features)``."""
    out_dir = out_dir or scratch_path(spark, "dense-lines")
    table = user_feature_table(spark, data_dir).filter(F.col("growth").isNotNull())
    write_dense_lines(table, out_dir, "growth", list(FEATURE_COLUMNS))
    return read_dense_lines(spark, out_dir)


def monthly_series_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """2015 monthly post series written as ``user v1 ... v12`` lines and read
    back; lines whose value count is not 12 are written to a report."""
    out_dir = out_dir or scratch_path(spark, "series-lines")
    series = monthly_series(activity_rows(spark, data_dir, kinds=["post"])).select("user_id", "months")
    write_series_lines(series, f"{out_dir}/lines")
    back = read_series_lines(spark, f"{out_dir}/lines")
    back.filter(F.col("width") != 12).write.mode("errorifexists").parquet(f"{out_dir}/bad_width")
    return back.select("user_id", "months")


MONTHLY_SERIES_ROUND_TRIP_SQL = """
SELECT user_id, CAST([""" + ", ".join(
    f"count(*) FILTER (WHERE substr(ts, 6, 2) = '{m:02d}')" for m in range(1, 13)) + """] AS BIGINT[])
    AS months
FROM post_log WHERE substr(ts, 1, 4) = '2015' GROUP BY user_id
"""

"""Externally prepared attribute lines: a user id, then numbers.

A line is split on single spaces.  The first token is the user id; the other
tokens, minus empty ones (doubled or trailing spaces) and minus repeats of the
id, are the numbers in order.  Parsing is a chain of SQL array functions, so
it runs inside whole-stage code generation on each executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.sources.tables import read_table

EXPECTED_WIDTH = 437


def parse_attribute_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(user_id, features array<double>, width int)``, one row per line.

    ``array_remove`` and the array cast are code-generated and evaluate the
    id once per line (a lambda that referred to the id would recompute it for
    every token once the optimizer inlines the projection).
    """
    line = F.col(line_col)
    user_id = F.substring_index(line, " ", 1)
    tokens = F.split(line, " ")
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    numbers = F.array_remove(F.array_remove(rest, ""), user_id)
    return (lines.select(user_id.alias("user_id"), numbers.cast("array<double>").alias("features"))
            .withColumn("width", F.size("features").cast("int")))


def read_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_attribute_lines(read_table(spark, data_dir, "attribute_lines"))


def user_attributes(rows: DataFrame, width: int | None = None, users: DataFrame | None = None) -> DataFrame:
    """One attribute row per user, optionally only from lines of ``width`` and
    for the ``user_id`` values of ``users``, whose rows alone are then sorted.
    ``bad_width`` and ``bad_lines`` are the user's columns of ``width_report``,
    null and 0 where all lines have the expected width.

    A user's repeated lines are identical in practice; if they differ the
    largest array is kept, so the choice does not depend on partitioning.
    """
    if width is not None:
        rows = rows.filter(F.col("width") == width)
    if users is not None:
        rows = rows.join(users.select("user_id"), "user_id", "left_semi")
    return (rows.groupBy("user_id")
            .agg(F.max("features").alias("features"),
                 F.min(F.when(F.col("width") != EXPECTED_WIDTH, F.col("width"))).alias("bad_width"),
                 F.count_if(F.col("width") != EXPECTED_WIDTH).alias("bad_lines"))
            .withColumn("width", F.size("features").cast("int")))


def width_report(rows: DataFrame, expected: int = EXPECTED_WIDTH) -> DataFrame:
    """Users with a line whose count is not ``expected``: smallest such width
    and the number of such lines."""
    return (rows.filter(F.col("width") != expected)
            .groupBy("user_id")
            .agg(F.min("width").cast("int").alias("width"),
                 F.count(F.lit(1)).alias("bad_lines")))


def fit_width(features: str, width: int = EXPECTED_WIDTH):
    """The first ``width`` numbers, padded with zeros when there are fewer."""
    col = F.col(features)
    pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size(col), F.lit(0)))
    return F.slice(F.concat(col, pad), 1, width)

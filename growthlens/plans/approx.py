"""Approximate counting and quantile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.periods import month_number
from growthlens.operators import approx
from growthlens.operators.activity import activity_totals
from growthlens.sources.activity import activity_rows
from growthlens.sources.cohorts import training_users


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per kind and month of 2015."""
    rows = activity_rows(spark, data_dir).filter(F.substring("month", 1, 4) == "2015")
    rows = rows.withColumn("month", month_number("month"))
    return approx.approx_distinct(rows, ["kind", "month"], "user_id", "users_approx")


def approx_blog_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact views and estimated distinct viewers per viewed blog post."""
    views = activity_rows(spark, data_dir, kinds=["browse"]).withColumnRenamed("object_id", "blog_id")
    return approx.approx_distinct(views, ["blog_id"], "user_id", "viewers_approx", count_name="views")


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the training users' growth values."""
    users = training_users(spark, data_dir).filter(F.col("growth").isNotNull())
    return approx.approx_quantiles(users, "growth", [i / 10 for i in range(1, 10)])


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-user activity counts
    per kind, with the exact number of users of the kind."""
    totals = activity_totals(activity_rows(spark, data_dir))
    return approx.approx_quantiles(totals, "n", [0.5, 0.9, 0.99], keys=["kind"], with_count=True) \
        .select("kind", "q", F.col("value").cast("bigint").alias("value"), "users")

"""Explicit schemas for the site's raw tables and a reader that applies them.

Every table is read with a declared schema, never inferred, so a change in the
files fails loudly at the scan instead of silently changing a column type.
Parquet scans keep column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "post_log": T.StructType([
        T.StructField("user_id", _S), T.StructField("blog_id", _S), T.StructField("ts", _S)]),
    "browse_log": T.StructType([
        T.StructField("user_id", _S), T.StructField("blog_id", _S), T.StructField("ts", _S)]),
    "reaction_log": T.StructType([
        T.StructField("kind", _S), T.StructField("user_id", _S),
        T.StructField("blog_id", _S), T.StructField("ts", _S)]),
    "social_log": T.StructType([
        T.StructField("kind", _S), T.StructField("src_user", _S),
        T.StructField("dst_user", _S), T.StructField("ts", _S)]),
    "blog_lengths": T.StructType([
        T.StructField("blog_id", _S), T.StructField("words", T.LongType())]),
    "growth_targets": T.StructType([
        T.StructField("user_id", _S), T.StructField("growth", T.DoubleType())]),
    "scoring_ids": T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("user_id", _S)]),
    "attribute_lines": T.StructType([T.StructField("line", _S)]),
    "blog_texts": T.StructType([
        T.StructField("blog_id", _S), T.StructField("text", _S)]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the site's tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

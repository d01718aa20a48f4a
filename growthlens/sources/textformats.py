"""Line-oriented text formats: LIBSVM, dense labelled lines, monthly series.

All writers are distributed ``write.text`` jobs that build each line with SQL
string and array functions; all readers are distributed scans.  Writers refuse
to overwrite an existing path unless ``mode`` says otherwise, so a rerun never
silently appends a second copy of the rows.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.numeric import double_text, format4


def _value_text(x: Column, decimals: int | None) -> Column:
    if decimals is None:
        return double_text(x)
    if decimals != 4:
        raise ValueError("only four-decimal (#.####) or unrounded values are supported")
    return format4(x)


def libsvm_line(label_col: str = "label", features_col: str = "features",
                decimals: int | None = None) -> Column:
    """``label 1:v 2:v ... n:v`` with every index, zeros included."""
    pairs = F.transform(
        F.col(features_col),
        lambda x, i: F.concat((i + 1).cast("string"), F.lit(":"), _value_text(x, decimals)))
    return F.concat_ws(" ", double_text(F.col(label_col)), F.array_join(pairs, " "))


def write_libsvm(df: DataFrame, path: str, label_col: str = "label",
                 features_col: str = "features", decimals: int | None = None,
                 mode: str = "errorifexists", order_by: str | None = None,
                 partition_by: str | None = None) -> None:
    """Write LIBSVM text.  ``order_by`` keeps a global line order across files;
    ``partition_by`` writes one folder per value of that column."""
    if order_by:
        df = df.orderBy(order_by)
    keep = [partition_by] if partition_by else []
    out = df.select(libsvm_line(label_col, features_col, decimals).alias("value"), *keep)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None,
                as_array: bool = True) -> DataFrame:
    """``(label double, features)``; the width is given or inferred by a scan."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    df = reader.load(path)
    if as_array:
        df = df.select("label", vector_to_array("features").alias("features"))
    return df


def write_dense_lines(df: DataFrame, path: str, label_col: str,
                      feature_cols: list[str], mode: str = "errorifexists") -> None:
    """``label, f1 f2 ... fn`` with single spaces and no row id."""
    feats = F.concat_ws(" ", *[double_text(F.col(c)) if dict(df.dtypes)[c] in ("double", "float")
                               else F.col(c).cast("string") for c in feature_cols])
    line = F.concat(double_text(F.col(label_col)), F.lit(", "), feats)
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_dense_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(label double, features array<double>)``; runs of spaces are accepted."""
    raw = spark.read.text(path)
    head = F.substring_index("value", ",", 1)
    tail = F.expr("substring(value, length(substring_index(value, ',', 1)) + 2)")
    tokens = F.array_remove(F.split(F.trim(tail), " +"), "")
    return raw.select(F.trim(head).cast("double").alias("label"),
                      tokens.cast("array<double>").alias("features"))


def write_series_lines(df: DataFrame, path: str, id_col: str = "user_id",
                       values_col: str = "months", mode: str = "errorifexists") -> None:
    """``id v1 v2 ...`` per row."""
    line = F.concat_ws(" ", F.col(id_col),
                       F.array_join(F.transform(values_col, lambda v: v.cast("string")), " "))
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_series_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, months array<bigint>, width int)``, one row per line."""
    tokens = F.array_remove(F.split(F.trim(F.col("value")), " +"), "")
    parsed = spark.read.text(path).select(tokens.alias("_t"))
    return parsed.select(
        F.element_at("_t", 1).alias("user_id"),
        F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))).cast("array<bigint>").alias("months"),
    ).withColumn("width", F.size("months").cast("int"))

"""Small table-level steps around labelled rows: periods of typed times, tier
filters and relabelling, label shifts, width checks and labelled vectors."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.tiers import HIGH, LOW, export_label, growth_tier


def time_bucket(df: DataFrame, ts_col: str, grain: str | int, out_col: str = "period") -> DataFrame:
    """Adds the period of each row: ``"month"`` (``yyyy-MM``) or ``"day"``
    (``yyyy-MM-dd``) of a typed date or timestamp column, or, for raw text, a
    prefix of that many characters."""
    col = F.col(ts_col)
    if isinstance(grain, int):
        return df.withColumn(out_col, F.substring(col.cast("string"), 1, grain))
    patterns = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}
    if grain not in patterns:
        raise ValueError("grain must be 'month', 'day' or a prefix length")
    return df.withColumn(out_col, F.date_format(col, patterns[grain]))


def with_tier(df: DataFrame, growth_col: str = "growth", low: float = LOW, high: float = HIGH,
              out_col: str = "tier") -> DataFrame:
    """Adds the standard tier (both boundaries in the middle tier)."""
    return df.withColumn(out_col, growth_tier(growth_col, low, high))


def filter_tier(df: DataFrame, tier: int, growth_col: str = "growth", low: float = LOW,
                high: float = HIGH) -> DataFrame:
    """Rows of one standard tier, as a range filter the scan can push down."""
    g = F.col(growth_col)
    cond = {0: g < low, 1: (g >= low) & (g <= high), 2: g > high}[tier]
    return df.filter(cond & ~F.isnan(g))


def relabel_by_tier(df: DataFrame, growth_col: str = "growth", low: float = LOW,
                    high: float = HIGH, out_col: str = "label") -> DataFrame:
    """The export rule: 0.0 below ``low``, 1.0 strictly between, 2.0 from
    ``high``; rows at exactly ``low`` and without usable growth are dropped."""
    return (df.withColumn(out_col, export_label(growth_col, low, high))
            .filter(F.col(out_col).isNotNull()))


def shift_labels(df: DataFrame, by: float = -1.0, label_col: str = "label") -> DataFrame:
    """Moves class labels (1-based to 0-based with the default)."""
    return df.withColumn(label_col, F.col(label_col) + F.lit(float(by)))


def check_width(df: DataFrame, col: str, expected: int, key: str = "user_id") -> DataFrame:
    """``(key, width)`` of rows whose array is not ``expected`` long (null
    arrays included, with a null width)."""
    width = F.size(col)
    return (df.filter(F.col(col).isNull() | (width != expected))
            .select(key, F.when(F.col(col).isNotNull(), width).cast("int").alias("width")))


def to_labeled_vectors(df: DataFrame, label_col: str, features: str | list[str],
                       key: str = "user_id", width: int | None = None) -> DataFrame:
    """``(key, label, features vector)`` from an array column or from ordered
    numeric columns.  With ``width``, rows of another width raise on use
    (a wrong width would shift every later feature)."""
    if isinstance(features, str):
        arr = F.col(features)
        if width is not None:
            arr = F.when(F.size(arr) == width, arr).otherwise(
                F.raise_error(F.concat(F.lit("feature width is not "), F.lit(str(width)))))
        return df.select(key, F.col(label_col).cast("double").alias("label"),
                         array_to_vector(arr).alias("features"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return assembler.transform(df).select(key, F.col(label_col).cast("double").alias("label"), "features")

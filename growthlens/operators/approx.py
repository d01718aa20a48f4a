"""Approximate distinct counts and quantiles.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna summaries) are partial aggregates: each task keeps a sketch
of fixed size and only sketches are shuffled, so a key as hot as the busiest
blog post costs one sketch per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: about 1%, so
# three deviations stay inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of quantile summaries: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], col: str, name: str,
                    rsd: float = DISTINCT_RSD, count_name: str | None = None) -> DataFrame:
    """Estimated distinct ``col`` per ``keys`` (and the exact row count)."""
    aggs = [F.approx_count_distinct(col, rsd).alias(name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def approx_quantiles(df: DataFrame, col: str, qs: list[float], keys: list[str] | None = None,
                     accuracy: int = QUANTILE_ACCURACY, with_count: bool = False) -> DataFrame:
    """One row per key and ``q``: an observed value of rank close to ``q * n``."""
    keys = keys or []
    aggs = [F.percentile_approx(col, qs, accuracy).alias("_values")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("users"))
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                          F.col("_values").alias("value"))
    extra = ["users"] if with_count else []
    return (grouped.select(*keys, *extra, F.explode(zipped).alias("_z"))
            .select(*keys, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), *extra))

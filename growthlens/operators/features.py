"""Feature preparation: unit-deviation scaling, chi-square scores, top-k
selection and a repeatable split.

Chi-square is computed relationally: features are exploded to
``(position, value)`` cells holding one count per label, combined map-side,
then summed per position, so the work is two aggregations however many
distinct values a feature has (Spark's ``ChiSquareTest`` refuses features with
more than 10,000 categories).  With
``R`` the row total of a value, ``C`` the total of a label and ``N`` all rows,
Pearson's statistic over the full table is ``N * (sum(O^2 / (R * C)) - 1)``
summed over the non-empty cells only.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.stats import chi2_p_value


def keyed_split(df: DataFrame, key: str, weights: tuple[float, float] = (0.6, 0.4),
                seed: int = 1234, part_col: str = "part") -> DataFrame:
    """Adds ``part`` = ``train`` or ``test`` from a hash of ``seed:key``.

    The first eight hex digits of the MD5 give a uniform number in [0, 1); a
    row is in the training part when it falls below the training share.  The
    result depends only on the key and the seed, never on partitioning or on
    which executor computes it (recomputing a lost partition gives the same
    parts).
    """
    share = weights[0] / float(sum(weights))
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    uniform = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)
    return df.withColumn(part_col, F.when(uniform < share, F.lit("train")).otherwise(F.lit("test")))


def split_uniform_sql(key: str, seed: int) -> str:
    """The same uniform number in DuckDB SQL (for reference queries)."""
    return f"(CAST(('0x' || substr(md5('{seed}:' || {key}), 1, 8)) AS BIGINT) / 4294967296.0)"


def fit_scaler(df: DataFrame, features_col: str = "features"):
    """Fits per-position sample deviations (no centring) on ``df``; None for an
    empty table, which has none."""
    if df.isEmpty():
        return None
    vec = df.select(array_to_vector(features_col).alias("_vec"))
    return StandardScaler(withMean=False, withStd=True, inputCol="_vec",
                          outputCol="_scaled").fit(vec)


def apply_scaler(model, df: DataFrame, features_col: str = "features") -> DataFrame:
    """Divides each position by its fitted deviation; deviation 0 gives 0, and
    so does every position where nothing was there to fit."""
    if model is None:
        return df.withColumn(features_col, F.transform(features_col, lambda x: F.lit(0.0)))
    others = [c for c in df.columns if c != features_col]
    vec = df.select(*others, array_to_vector(features_col).alias("_vec"))
    out = model.transform(vec)
    return out.select(*others, vector_to_array("_scaled").alias(features_col))


def scale_features(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Scales to unit sample deviation over ``df`` itself (one statistics pass)."""
    return apply_scaler(fit_scaler(df, features_col), df, features_col)


def chi_square_scores(df: DataFrame, label_col: str = "label",
                      features_col: str = "features", with_p_value: bool = True) -> DataFrame:
    """``(feature_index int, statistic, dof bigint[, p_value])`` per position
    (1-based) of an equal-width ``array<double>`` column against the label.

    The label margin (one count per class) is read first; it has one row per
    class, a bound that does not grow with the data.  Then one aggregation
    keyed by ``(position, value)`` counts every label at once and a second,
    keyed by position, sums the cell terms.
    """
    margin = {r["label"]: r["c"] for r in
              df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("c")).collect()
              if r["label"] is not None}
    n_rows = float(sum(margin.values()))
    label = F.col(label_col)
    counts = [F.count_if(label == F.lit(lab)).alias(f"o{i}") for i, lab in enumerate(margin)]
    cells = (df.filter(label.isNotNull())
             .select(label, F.posexplode(features_col).alias("pos", "value"))
             .groupBy("pos", "value").agg(*counts))
    r = sum((F.col(f"o{i}") for i in range(len(margin))), F.lit(0))
    term = sum((F.col(f"o{i}") * F.col(f"o{i}") / (r * float(c))
                for i, c in enumerate(margin.values())), F.lit(0.0))
    per_pos = (cells.groupBy("pos")
               .agg(F.sum(term).alias("s"), F.count(F.lit(1)).alias("n_values")))
    scored = per_pos.select(
        (F.col("pos") + 1).cast("int").alias("feature_index"),
        F.greatest(F.lit(n_rows) * (F.col("s") - 1.0), F.lit(0.0)).alias("statistic"),
        ((F.col("n_values") - 1) * max(len(margin) - 1, 0)).cast("bigint").alias("dof"))
    if with_p_value:
        scored = scored.withColumn("p_value", chi2_p_value("statistic", "dof"))
    return scored


def _stable(stat_col: str = "statistic"):
    # Sums of floating-point terms in a different order can differ in the
    # last bits; rank on a rounded statistic so equal tables tie exactly.
    return F.round(F.col(stat_col), 6)


def rank_by_statistic(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` positions with the largest statistic, ties to the lower one,
    with ``rank`` (1 = largest).  ``scores`` has one row per feature."""
    order = Window.orderBy(_stable().desc(), F.col("feature_index").asc())
    return (scores.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k))


def rank_by_p_value(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` positions with the smallest p-value, then larger statistic,
    then lower position.  P-values count to ten digits, so that rounding doesn't
    decide between equal features."""
    order = Window.orderBy(F.format_string("%.9e", "p_value").cast("double").asc(), _stable().desc(), F.col("feature_index").asc())
    return (scores.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k))


def kept_positions(ranked: DataFrame) -> list[int]:
    """The kept 1-based positions in their original order.  At most ``k`` rows
    (one per kept feature) reach the driver."""
    return sorted(int(r.feature_index) for r in ranked.select("feature_index").collect())


def slice_features(df: DataFrame, positions: list[int], features_col: str = "features") -> DataFrame:
    """Keeps the listed 1-based positions of an array column, in that order."""
    picked = F.array(*[F.element_at(features_col, p) for p in positions])
    return df.withColumn(features_col, picked)

"""Jobs over the externally prepared attribute rows: parsing, checks, labelled
exports, scaling and chi-square feature scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.tiers import HIGH, LOW, growth_tier
from growthlens.operators import features as feat
from growthlens.session import scratch_path
from growthlens.sources.attributes import (EXPECTED_WIDTH, read_attribute_rows, user_attributes,
                                           width_report)
from growthlens.sources.cohorts import scoring_lines, training_users
from growthlens.sources.tables import read_table
from growthlens.sources.textformats import write_libsvm


def parse_attribute_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute line as ``(user_id, features, width)``."""
    return read_attribute_rows(spark, data_dir)


def attribute_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a line whose number count is not the expected width."""
    return width_report(read_attribute_rows(spark, data_dir))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a written table, so that exports, reports and the caller read
    numbers instead of parsing the attribute lines again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _rows_with_growth(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    users = training_users(spark, data_dir).filter(F.col("growth").isNotNull())
    attrs = user_attributes(read_attribute_rows(spark, data_dir), width, users)
    return attrs.join(users, "user_id").withColumnRenamed("growth", "label")


def growth_labelled_rows(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """``(user_id, label = growth, features)`` for users with an attribute
    line and a usable growth value (optionally only lines of ``width``)."""
    return _rows_with_growth(spark, data_dir, width).select("user_id", "label", "features")


def tier_labelled_rows(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """``(user_id, label = tier as double, features)``."""
    return (growth_labelled_rows(spark, data_dir, width)
            .select("user_id", growth_tier("label").cast("double").alias("label"), "features"))


def middle_tier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth-labelled rows of full width in the middle tier."""
    return (growth_labelled_rows(spark, data_dir, EXPECTED_WIDTH)
            .filter(F.col("label").between(LOW, HIGH)))


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, user_id, features, width)`` for every scoring line.

    Fails when a listed user has no attribute line, as dropping the line would
    shift every later position of the export.  All such ids are written to a
    table that the error names.
    """
    lines = scoring_lines(spark, data_dir)
    attrs = user_attributes(read_attribute_rows(spark, data_dir), users=lines)
    rows = _stored(lines.join(attrs, "user_id", "left").select("line_no", "user_id", "features", "width"), "scoring-rows")
    fail_on_missing(rows, rows.filter(F.col("features").isNotNull()))
    return rows


def fail_on_missing(lines: DataFrame, attrs: DataFrame) -> None:
    """Fails if a listed user is not in ``attrs``, and stores all such ids."""
    spark = lines.sparkSession
    missing = lines.join(attrs, "user_id", "left_anti").select("user_id").distinct()
    if not missing.isEmpty():
        report = scratch_path(spark, "missing-attributes")
        missing.write.parquet(report)
        stored = spark.read.parquet(report)
        some = ", ".join(r.user_id for r in stored.orderBy("user_id").limit(5).collect())
        raise ValueError(f"{stored.count()} scoring ids have no attribute line, listed in {report}; among them: {some}")


def export_scoring_attributes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring users' attribute rows in list order with placeholder label 0,
    written as unrounded LIBSVM in ``line_no`` order, with a width report."""
    out_dir = out_dir or scratch_path(spark, "scoring-export")
    rows = scoring_rows(spark, data_dir).select("line_no", "user_id", F.lit(0.0).alias("label"),
                                                "features", "width")
    write_libsvm(rows, f"{out_dir}/libsvm", order_by="line_no")
    (rows.filter(F.col("width") != EXPECTED_WIDTH).select("line_no", "user_id", "width")
     .write.mode("errorifexists").parquet(f"{out_dir}/width_report"))
    return rows.orderBy("line_no")


def export_training_attributes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attribute rows labelled with growth, written as unrounded LIBSVM, with
    a report of users whose number count is not the expected width."""
    out_dir = out_dir or scratch_path(spark, "training-export")
    rows = _stored(_rows_with_growth(spark, data_dir), "training-rows")
    write_libsvm(rows, f"{out_dir}/libsvm")
    (rows.filter(F.col("bad_lines") > 0).select("user_id", F.col("bad_width").alias("width"), "bad_lines")
     .write.mode("errorifexists").parquet(f"{out_dir}/width_report"))
    return rows.select("user_id", "label", "features")


def export_tier_attributes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attribute rows labelled with the growth tier, written as LIBSVM."""
    out_dir = out_dir or scratch_path(spark, "tier-export")
    rows = _stored(tier_labelled_rows(spark, data_dir), "tier-rows")
    write_libsvm(rows, f"{out_dir}/libsvm")
    return rows


def split_by_tier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Writes one LIBSVM dataset per tier (continuous label kept, folder
    ``tier=<t>``) and returns the row count and label range of each tier.
    An existing output is refused unless ``mode`` allows it."""
    out_dir = out_dir or scratch_path(spark, "tiers")
    rows = growth_labelled_rows(spark, data_dir).withColumn("tier", growth_tier("label"))
    label, seen = F.col("label"), Observation()
    of = {t: F.when(F.col("tier") == t, label) for t in range(3)}
    # Counted while the rows are written.
    rows = rows.observe(seen, *(f(c).alias(f"{name}{t}") for t, c in of.items()
                                for name, f in (("n", F.count), ("min", F.min), ("max", F.max))))
    write_libsvm(rows, out_dir, partition_by="tier", mode=mode)
    found = seen.get
    return spark.createDataFrame([(t, found[f"n{t}"], found[f"min{t}"], found[f"max{t}"]) for t in of],
                                 "tier int, n_rows bigint, min_label double, max_label double")


def scale_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training users' full-width attribute rows divided by the sample
    deviation of each position (no centring; deviation 0 gives 0)."""
    cohort = read_table(spark, data_dir, "growth_targets").select("user_id")
    rows = (user_attributes(read_attribute_rows(spark, data_dir), EXPECTED_WIDTH)
            .join(cohort, "user_id", "left_semi").select("user_id", "features"))
    return feat.scale_features(rows)


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square statistic, degrees of freedom and p-value of every attribute
    position against the growth tier."""
    return feat.chi_square_scores(tier_labelled_rows(spark, data_dir, EXPECTED_WIDTH))


def chi_square_top75_by_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 75 positions most associated with the tier by p-value."""
    ranked = feat.rank_by_p_value(chi_square_scores(spark, data_dir), 75)
    return ranked.select("feature_index", "statistic", "p_value", "rank")


def select_features_k60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-labelled rows reduced to the 60 positions with the largest
    chi-square statistic, kept in their original order."""
    rows = tier_labelled_rows(spark, data_dir, EXPECTED_WIDTH).cache()
    scores = feat.chi_square_scores(rows, with_p_value=False)
    positions = feat.kept_positions(feat.rank_by_statistic(scores, 60))
    return feat.slice_features(rows, positions).select("user_id", "label", "features")


# Reference SQL (DuckDB).

PARSED_ATTRIBUTES_SQL = """
WITH tokens AS (SELECT string_split(line, ' ') AS t FROM attribute_lines),
parsed AS (
  SELECT t[1] AS user_id,
         list_transform(list_filter(t[2:], lambda x: x <> '' AND x <> t[1]), lambda x: CAST(x AS DOUBLE))
           AS features
  FROM tokens
)
"""

PARSE_ATTRIBUTE_LINES_SQL = PARSED_ATTRIBUTES_SQL + """
SELECT user_id, features, CAST(len(features) AS INTEGER) AS width FROM parsed
"""

ATTRIBUTE_WIDTH_CHECK_SQL = PARSED_ATTRIBUTES_SQL + """
SELECT user_id, CAST(min(len(features)) AS INTEGER) AS width, CAST(count(*) AS BIGINT) AS bad_lines
FROM parsed WHERE len(features) <> 437 GROUP BY user_id
"""

_LABELLED_SQL = PARSED_ATTRIBUTES_SQL + """
, users AS (
  SELECT user_id, max(CASE WHEN NOT isnan(growth) THEN growth END) AS growth
  FROM growth_targets GROUP BY user_id
), attrs AS (SELECT user_id, max(features) AS features FROM parsed GROUP BY user_id)
"""

EXPORT_TRAINING_ATTRIBUTES_SQL = _LABELLED_SQL + """
SELECT a.user_id, u.growth AS label, a.features
FROM attrs a JOIN users u ON a.user_id = u.user_id WHERE u.growth IS NOT NULL
"""

EXPORT_TIER_ATTRIBUTES_SQL = _LABELLED_SQL + """
SELECT a.user_id,
       CASE WHEN growth < 0.002 THEN 0.0 WHEN growth <= 0.01 THEN 1.0 ELSE 2.0 END AS label,
       a.features
FROM attrs a JOIN users u ON a.user_id = u.user_id WHERE u.growth IS NOT NULL
"""

EXPORT_SCORING_ATTRIBUTES_SQL = _LABELLED_SQL + """
SELECT s.line_no, s.user_id, 0.0 AS label, a.features, CAST(len(a.features) AS INTEGER) AS width
FROM scoring_ids s JOIN attrs a ON s.user_id = a.user_id
"""

SPLIT_BY_TIER_SQL = """
WITH rows AS (""" + EXPORT_TRAINING_ATTRIBUTES_SQL + """),
tiers AS (SELECT CASE WHEN label < 0.002 THEN 0 WHEN label <= 0.01 THEN 1 ELSE 2 END AS tier, label
          FROM rows)
SELECT d.tier, CAST(count(t.label) AS BIGINT) AS n_rows, min(t.label) AS min_label,
       max(t.label) AS max_label
FROM (VALUES (0), (1), (2)) d(tier) LEFT JOIN tiers t ON t.tier = d.tier GROUP BY d.tier
"""

SCALE_ATTRIBUTES_SQL = PARSED_ATTRIBUTES_SQL + """
, attrs AS (
  SELECT user_id, max(features) AS features FROM parsed
  WHERE len(features) = 437 AND user_id IN (SELECT user_id FROM growth_targets)
  GROUP BY user_id
), cells AS (
  SELECT user_id, unnest(generate_series(1, 437)) AS pos, unnest(features) AS v FROM attrs
), sd AS (SELECT pos, stddev_samp(v) AS sd FROM cells GROUP BY pos)
SELECT user_id, list(CASE WHEN sd > 0 THEN v / sd ELSE 0.0 END ORDER BY c.pos) AS features
FROM cells c JOIN sd ON c.pos = sd.pos GROUP BY user_id
"""

CHI_SQUARE_STATISTICS_SQL = _LABELLED_SQL + """
, rows AS (
  SELECT CASE WHEN growth < 0.002 THEN 0.0 WHEN growth <= 0.01 THEN 1.0 ELSE 2.0 END AS label,
         a.features
  FROM attrs a JOIN users u ON a.user_id = u.user_id
  WHERE u.growth IS NOT NULL AND len(a.features) = 437
), cells AS (
  SELECT label, unnest(generate_series(1, 437)) AS pos, unnest(features) AS v FROM rows
), o AS (SELECT pos, v, label, count(*) AS o FROM cells GROUP BY ALL),
r AS (SELECT pos, v, sum(o) AS r FROM o GROUP BY ALL),
c AS (SELECT label, count(*) AS c FROM rows GROUP BY label),
n AS (SELECT count(*) AS n, count(DISTINCT label) AS k FROM rows)
SELECT CAST(o.pos AS INTEGER) AS feature_index,
       greatest(any_value(n.n) * (sum(o.o * o.o / (r.r * c.c)) - 1), 0) AS statistic,
       CAST((count(DISTINCT o.v) - 1) * (any_value(n.k) - 1) AS BIGINT) AS dof
FROM o JOIN r USING (pos, v) JOIN c USING (label) CROSS JOIN n
GROUP BY o.pos
"""

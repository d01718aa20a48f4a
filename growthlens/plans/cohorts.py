"""Jobs over the training targets: cohort, tiers, relabelling and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.tiers import HIGH, LOW, export_label, growth_tier
from growthlens.operators.features import keyed_split
from growthlens.sources.cohorts import user_growth
from growthlens.sources.tables import read_table


def training_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct training user: growth, number of lines and whether
    its usable values disagree.  The targets are read with an explicit schema."""
    return user_growth(read_table(spark, data_dir, "growth_targets"))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_cohort(spark, data_dir).select("user_id", "growth")


def growth_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training user's growth and standard tier (null growth, null tier)."""
    return _users(spark, data_dir).withColumn("tier", growth_tier("growth"))


def middle_tier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training users with ``LOW <= growth <= HIGH``."""
    return _users(spark, data_dir).filter(F.col("growth").between(LOW, HIGH))


def relabelled_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training users relabelled by the export rule (exactly ``LOW`` dropped)."""
    return (_users(spark, data_dir)
            .withColumn("label", export_label("growth"))
            .filter(F.col("label").isNotNull()))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per tier; tiers 0-2 always present, plus a null tier if any user
    has no usable growth."""
    counts = growth_tiers(spark, data_dir).groupBy("tier").agg(F.count(F.lit(1)).alias("users"))
    domain = spark.range(3).select(F.col("id").cast("int").alias("tier"))
    return (domain.join(counts, "tier", "full_outer")
            .select("tier", F.coalesce("users", F.lit(0)).alias("users")))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 1234,
                     weights: tuple[float, float] = (0.6, 0.4)) -> DataFrame:
    """Each distinct training user in ``train`` or ``test``, decided by a hash of
    the seed and the id, so the parts never depend on partitioning."""
    users = read_table(spark, data_dir, "growth_targets").select("user_id").distinct()
    return keyed_split(users, "user_id", weights=weights, seed=seed)


USER_GROWTH_SQL = """
WITH users AS (
  SELECT user_id,
         max(CASE WHEN NOT isnan(growth) THEN growth END) AS growth,
         count(*) AS lines,
         coalesce(min(CASE WHEN NOT isnan(growth) THEN growth END)
                  <> max(CASE WHEN NOT isnan(growth) THEN growth END), false) AS conflicting
  FROM growth_targets GROUP BY user_id
)
"""

TIER_SQL = "CASE WHEN growth < 0.002 THEN 0 WHEN growth <= 0.01 THEN 1 WHEN growth > 0.01 THEN 2 END"

TRAINING_COHORT_SQL = USER_GROWTH_SQL + """
SELECT user_id, growth, CAST(lines AS BIGINT) AS lines, conflicting FROM users
"""

GROWTH_TIERS_SQL = USER_GROWTH_SQL + f"""
SELECT user_id, growth, CAST({TIER_SQL} AS INTEGER) AS tier FROM users
"""

MIDDLE_TIER_USERS_SQL = USER_GROWTH_SQL + """
SELECT user_id, growth FROM users WHERE growth BETWEEN 0.002 AND 0.01
"""

RELABELLED_TIERS_SQL = USER_GROWTH_SQL + """
SELECT user_id, growth,
       CASE WHEN growth < 0.002 THEN 0.0 WHEN growth < 0.01 THEN 1.0 ELSE 2.0 END AS label
FROM users WHERE growth IS NOT NULL AND growth <> 0.002
"""

TIER_COUNTS_SQL = USER_GROWTH_SQL + f"""
, tiers AS (SELECT CAST({TIER_SQL} AS INTEGER) AS tier FROM users)
SELECT d.tier, CAST(count(t.tier) AS BIGINT) AS users
FROM (VALUES (0), (1), (2)) d(tier) LEFT JOIN tiers t ON t.tier = d.tier GROUP BY d.tier
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT) FROM tiers WHERE tier IS NULL HAVING count(*) > 0
"""

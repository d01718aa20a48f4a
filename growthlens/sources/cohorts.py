"""Training targets and the scoring list.

The targets file has one line per training user with its growth value, but
lines repeat and values can be null or NaN.  A user's growth is the largest
usable (non-null, non-NaN) value among its lines.  The scoring list keeps its
file position in ``line_no``, which is the only link between an exported row
and its user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.tiers import clean_growth
from growthlens.sources.tables import read_table


def user_growth(targets: DataFrame) -> DataFrame:
    """One row per distinct ``user_id``: growth, lines, conflicting.

    ``conflicting`` is true when the usable values of a user disagree.
    """
    g = clean_growth("growth")
    return (targets.groupBy("user_id")
            .agg(F.max(g).alias("growth"),
                 F.count(F.lit(1)).alias("lines"),
                 (F.min(g) != F.max(g)).alias("conflicting"))
            .select("user_id", "growth", "lines",
                    F.coalesce("conflicting", F.lit(False)).alias("conflicting")))


def training_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, growth)`` for every distinct user of the targets file."""
    return user_growth(read_table(spark, data_dir, "growth_targets")).select("user_id", "growth")


def scoring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, user_id)`` in file order (sort by ``line_no``)."""
    return read_table(spark, data_dir, "scoring_ids").select("line_no", "user_id")

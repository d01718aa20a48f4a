"""Per-user profile jobs: post lengths, summary features, the 93-feature
modelling table and cohort coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.tiers import growth_tier
from growthlens.operators import profile as prof
from growthlens.operators.activity import active_period_counts, active_periods
from growthlens.sources.activity import activity_rows
from growthlens.sources.attributes import read_attribute_rows
from growthlens.sources.cohorts import training_users
from growthlens.sources.tables import read_table


RECEIVED_KINDS = ("browse", "comment", "vote_up", "vote_down", "favorite")


def post_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post row paired with every length row of its blog."""
    return prof.post_word_pairs(read_table(spark, data_dir, "post_log"),
                                read_table(spark, data_dir, "blog_lengths"))


def post_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-matched posts, total words and mean words per author."""
    return prof.post_word_stats(read_table(spark, data_dir, "post_log"),
                                read_table(spark, data_dir, "blog_lengths"))


def _cohort_summary(spark: SparkSession, data_dir: str, with_series: bool) -> DataFrame:
    """The summary of the cohort's users.  Activity is filtered by the cohort at
    its first aggregate, so only partial counts of its users are shuffled on."""
    users = training_users(spark, data_dir)
    activity = activity_rows(spark, data_dir)
    posts = read_table(spark, data_dir, "post_log")
    lengths = read_table(spark, data_dir, "blog_lengths")
    return prof.user_summary(users, activity, posts, lengths, with_series=with_series)


def user_profile_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and the nine summary features for every training user."""
    return _cohort_summary(spark, data_dir, with_series=False)


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and all 93 features (nine summaries, then 7 x 12 monthly counts
    of 2015) for every training user; absent activity counts as zero."""
    return _cohort_summary(spark, data_dir, with_series=True)


def scoring_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 93 features for every scoring-list line (a user listed twice gives
    two rows), keyed by ``line_no``; users without activity get zeros."""
    lines = read_table(spark, data_dir, "scoring_ids").select("line_no", "user_id")
    return prof.user_summary(lines, activity_rows(spark, data_dir),
                             read_table(spark, data_dir, "post_log"),
                             read_table(spark, data_dir, "blog_lengths"), with_series=True)


def all_user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary features, plus post and view totals, for every user seen
    in any log."""
    rollup = prof.activity_rollup(activity_rows(spark, data_dir))
    words = prof.post_word_stats(read_table(spark, data_dir, "post_log"),
                                 read_table(spark, data_dir, "blog_lengths"))
    cols = list(prof.SUMMARY_FEATURES) + ["n_post", "n_browse"]
    return (rollup.join(words.select("user_id", "avg_words"), "user_id", "left")
            .select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in cols]))


def author_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, comments, votes and favourites that each author's posts receive,
    and the different users they come from."""
    received = activity_rows(spark, data_dir, kinds=RECEIVED_KINDS)
    return prof.reception(read_table(spark, data_dir, "post_log"), received, RECEIVED_KINDS)


def tier_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean summary features of training users per growth tier."""
    profile = user_profile_basic(spark, data_dir).withColumn("tier", growth_tier("growth"))
    return prof.tier_profile(profile)


def growth_tier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training user's active posting months and growth tier."""
    users = training_users(spark, data_dir)
    posts = activity_rows(spark, data_dir, kinds=["post"])
    months = active_period_counts(active_periods(posts)).select("user_id", "active_post_months")
    return (users.join(months, "user_id", "left")
            .select("user_id",
                    F.coalesce("active_post_months", F.lit(0)).cast("bigint").alias("active_post_months"),
                    growth_tier("growth").alias("tier")))


def cohort_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the training and scoring cohorts: users, and how many have attribute
    lines, any activity, posts, and (training) no usable growth."""
    training = training_users(spark, data_dir).select(
        F.lit("training").alias("cohort"), "user_id", F.col("growth").isNull().alias("no_growth"))
    scoring = (read_table(spark, data_dir, "scoring_ids").select("user_id").distinct()
               .select(F.lit("scoring").alias("cohort"), "user_id", F.lit(False).alias("no_growth")))
    members = training.unionByName(scoring)
    with_attr = read_attribute_rows(spark, data_dir).select("user_id").distinct() \
        .withColumn("_attr", F.lit(True))
    active = (activity_rows(spark, data_dir).groupBy("user_id")
              .agg(F.max(F.col("kind") == "post").alias("_posted")))
    joined = members.join(with_attr, "user_id", "left").join(active, "user_id", "left")
    return (joined.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("_attr").isNotNull()).alias("with_attributes"),
                 F.count_if(F.col("_posted").isNotNull()).alias("with_activity"),
                 F.count_if(F.coalesce("_posted", F.lit(False))).alias("with_posts"),
                 F.count_if("no_growth").alias("null_growth")))


# Reference SQL (DuckDB).

_PAIRS_SQL = """
SELECT p.user_id, p.blog_id, l.words FROM post_log p JOIN blog_lengths l ON p.blog_id = l.blog_id
"""

POST_WORD_COUNTS_SQL = _PAIRS_SQL

_STATS_SQL = """
SELECT user_id, count(*) AS posts, sum(words) AS total_words
FROM (""" + _PAIRS_SQL + """) WHERE words IS NOT NULL GROUP BY user_id
"""

POST_WORD_STATS_SQL = """
SELECT user_id, CAST(posts AS BIGINT) AS posts, CAST(total_words AS BIGINT) AS total_words,
       CAST(floor((2 * total_words + posts) / (2 * posts)) AS BIGINT) AS avg_words
FROM (""" + _STATS_SQL + ")"

_SUMMARY_SQL = """
WITH activity AS (
  SELECT 'post' AS kind, user_id, substr(ts, 1, 7) AS month, NULL AS day FROM post_log
  UNION ALL
  SELECT 'browse', user_id, substr(ts, 1, 4) || '-' || substr(ts, 5, 2),
         substr(ts, 1, 4) || '-' || substr(ts, 5, 2) || '-' || substr(ts, 7, 2) FROM browse_log
  UNION ALL SELECT kind, user_id, substr(ts, 1, 7), NULL FROM reaction_log
  UNION ALL SELECT kind, dst_user, substr(ts, 1, 7), NULL FROM social_log
), counted AS (
  SELECT user_id, kind, month, day, count(*) AS n FROM activity GROUP BY ALL
), rollup AS (
  SELECT user_id,
    count(*) FILTER (WHERE kind = 'post' AND month IS NOT NULL AND n >= 4) AS active_post_months,
    count(*) FILTER (WHERE kind = 'browse' AND day IS NOT NULL AND n >= 4) AS active_browse_days,
    {totals}
    {series}
  FROM counted GROUP BY user_id
), words AS (
  SELECT user_id, CAST(floor((2 * total_words + posts) / (2 * posts)) AS BIGINT) AS avg_words
  FROM (""" + _STATS_SQL + """)
)
"""

_KINDS = ("post", "browse", "comment", "vote_up", "vote_down", "favorite", "follow", "letter")
_TOTALS = ",\n    ".join(f"coalesce(sum(n) FILTER (WHERE kind = '{k}'), 0) AS n_{k}" for k in _KINDS)
_SERIES = "".join(
    f",\n    coalesce(sum(n) FILTER (WHERE kind = '{k}' AND month = '2015-{m:02d}'), 0) AS {k}_m{m:02d}"
    for k in ("post", "browse", "comment", "vote_up", "vote_down", "favorite", "letter")
    for m in range(1, 13))

_FEATS = ("avg_words", "active_post_months", "active_browse_days", "n_comment", "n_vote_up",
          "n_vote_down", "n_favorite", "n_follow", "n_letter")


def _select_features(cols) -> str:
    return ", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in cols)


_USERS_SQL = """
, users AS (
  SELECT user_id, max(CASE WHEN NOT isnan(growth) THEN growth END) AS growth
  FROM growth_targets GROUP BY user_id
)
"""

USER_PROFILE_BASIC_SQL = _SUMMARY_SQL.format(totals=_TOTALS, series="") + _USERS_SQL + \
    "SELECT u.user_id, u.growth, " + _select_features(_FEATS) + \
    " FROM users u LEFT JOIN rollup r ON u.user_id = r.user_id" \
    " LEFT JOIN words w ON u.user_id = w.user_id"

_SERIES_COLS = tuple(f"{k}_m{m:02d}" for k in ("post", "browse", "comment", "vote_up", "vote_down",
                                               "favorite", "letter") for m in range(1, 13))

USER_FEATURE_TABLE_SQL = _SUMMARY_SQL.format(totals=_TOTALS, series=_SERIES) + _USERS_SQL + \
    "SELECT u.user_id, u.growth, " + _select_features(_FEATS + _SERIES_COLS) + \
    " FROM users u LEFT JOIN rollup r ON u.user_id = r.user_id" \
    " LEFT JOIN words w ON u.user_id = w.user_id"

SCORING_FEATURE_TABLE_SQL = _SUMMARY_SQL.format(totals=_TOTALS, series=_SERIES) + \
    "SELECT s.line_no, s.user_id, " + _select_features(_FEATS + _SERIES_COLS) + \
    " FROM scoring_ids s LEFT JOIN rollup r ON s.user_id = r.user_id" \
    " LEFT JOIN words w ON s.user_id = w.user_id"

ALL_USER_ACTIVITY_PROFILE_SQL = _SUMMARY_SQL.format(totals=_TOTALS, series="") + \
    "SELECT r.user_id, " + _select_features(_FEATS + ("n_post", "n_browse")) + \
    " FROM rollup r LEFT JOIN words w ON r.user_id = w.user_id"

TIER_FEATURE_PROFILE_SQL = "SELECT CAST(CASE WHEN growth < 0.002 THEN 0 WHEN growth <= 0.01 THEN 1 " \
    "WHEN growth > 0.01 THEN 2 END AS INTEGER) AS tier, CAST(count(*) AS BIGINT) AS users, " + \
    ", ".join(f"avg({c}) AS mean_{c}" for c in _FEATS) + \
    " FROM (" + USER_PROFILE_BASIC_SQL + ") GROUP BY 1"

GROWTH_TIER_ACTIVITY_SQL = """
WITH users AS (
  SELECT user_id, max(CASE WHEN NOT isnan(growth) THEN growth END) AS growth
  FROM growth_targets GROUP BY user_id
), months AS (
  SELECT user_id, count(*) AS active_post_months FROM (
    SELECT user_id, substr(ts, 1, 7) AS month FROM post_log WHERE ts IS NOT NULL
    GROUP BY user_id, month HAVING count(*) >= 4) GROUP BY user_id
)
SELECT u.user_id, CAST(coalesce(m.active_post_months, 0) AS BIGINT) AS active_post_months,
       CAST(CASE WHEN growth < 0.002 THEN 0 WHEN growth <= 0.01 THEN 1 WHEN growth > 0.01 THEN 2 END
            AS INTEGER) AS tier
FROM users u LEFT JOIN months m ON u.user_id = m.user_id
"""

COHORT_COVERAGE_REPORT_SQL = """
WITH members AS (
  SELECT 'training' AS cohort, user_id,
         max(CASE WHEN NOT isnan(growth) THEN growth END) IS NULL AS no_growth
  FROM growth_targets GROUP BY user_id
  UNION ALL
  SELECT DISTINCT 'scoring', user_id, false FROM scoring_ids
), attr AS (SELECT DISTINCT string_split(line, ' ')[1] AS user_id FROM attribute_lines),
active AS (
  SELECT user_id, bool_or(kind = 'post') AS posted FROM (
    SELECT 'post' AS kind, user_id FROM post_log
    UNION ALL SELECT 'browse', user_id FROM browse_log
    UNION ALL SELECT kind, user_id FROM reaction_log
    UNION ALL SELECT kind, dst_user FROM social_log) GROUP BY user_id
)
SELECT cohort, CAST(count(*) AS BIGINT) AS users,
       CAST(count(a.user_id) AS BIGINT) AS with_attributes,
       CAST(count(x.user_id) AS BIGINT) AS with_activity,
       CAST(count(*) FILTER (WHERE x.posted) AS BIGINT) AS with_posts,
       CAST(count(*) FILTER (WHERE no_growth) AS BIGINT) AS null_growth
FROM members m LEFT JOIN attr a ON m.user_id = a.user_id LEFT JOIN active x ON m.user_id = x.user_id
GROUP BY cohort
"""

AUTHOR_RECEPTION_SQL = """
WITH posts AS (SELECT DISTINCT user_id AS author, blog_id FROM post_log),
received AS (SELECT 'browse' AS kind, user_id, blog_id FROM browse_log UNION ALL SELECT kind, user_id, blog_id FROM reaction_log)
SELECT author, count(DISTINCT blog_id) AS posts, """ + ", ".join(
    f"count(*) FILTER (WHERE kind = '{kind}') AS n_{kind}" for kind in RECEIVED_KINDS) + """,
       count(DISTINCT user_id) AS users
FROM posts LEFT JOIN received USING (blog_id) GROUP BY author
"""

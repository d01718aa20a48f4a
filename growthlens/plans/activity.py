"""Jobs over the activity logs.  Each takes ``(spark, data_dir)``, where
``data_dir`` holds the site's tables as ``<name>.parquet``, and returns a lazy
DataFrame (jobs that must write data do so before returning)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.periods import parse_wall_clock
from growthlens.operators import activity as act
from growthlens.session import scratch_path
from growthlens.sources.activity import (LAYOUTS, SERIES_KINDS, SOURCES, activity_rows,
                                         normalize_log)
from growthlens.sources.cohorts import training_users
from growthlens.sources.tables import read_table


def load_activity_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the four logs with explicit schemas into one typed activity table.

    ``event_time`` is the stamp read as wall-clock time in the layout of its
    log, null when missing or unreadable.  The table is written partitioned
    by kind (so a reader of one kind scans one folder) and, within a kind, by
    whether the time is ``readable``.  Rows without a readable time also go to
    a quarantine table that names their source log.
    Returns the written table.
    """
    out_dir = out_dir or scratch_path(spark, "activity")
    parts = []
    for source in SOURCES:
        rows = normalize_log(read_table(spark, data_dir, source), source)
        parts.append(rows.withColumn("event_time", parse_wall_clock("ts", LAYOUTS[source])))
    typed = parts[0]
    for part in parts[1:]:
        typed = typed.unionByName(part)
    typed = typed.select("source", "kind", "user_id", "object_id", "ts", "event_time",
                         F.col("event_time").isNotNull().alias("readable"))
    typed.write.mode("errorifexists").partitionBy("kind", "readable").parquet(f"{out_dir}/activity")
    stored = spark.read.schema(typed.schema).parquet(f"{out_dir}/activity")
    # The raw logs are scanned once, and the quarantine reads the folders of
    # unreadable rows alone.
    (stored.filter(~F.col("readable"))
     .select("source", "kind", "user_id", "object_id", "ts")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return stored.select("kind", "user_id", "object_id", "ts", "event_time")


def activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user and kind over all users."""
    return act.activity_totals(activity_rows(spark, data_dir))


def monthly_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user, kind and written calendar month (any year)."""
    return act.monthly_period_counts(activity_rows(spark, data_dir))


def daily_browse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per user and written calendar day."""
    return act.daily_counts(activity_rows(spark, data_dir, kinds=["browse"]), "browse")


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-months with 4+ posts and user-days with 4+ page views."""
    return act.active_periods(activity_rows(spark, data_dir, kinds=["post", "browse"]))


def active_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active posting months and active browsing days per user."""
    return act.active_period_counts(active_periods(spark, data_dir))


def monthly_activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve zero-filled monthly counts of 2015 per user and kind (no follows)."""
    return act.monthly_series(activity_rows(spark, data_dir, kinds=SERIES_KINDS))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows credited to a training user, once per input row."""
    cohort = training_users(spark, data_dir).select("user_id")
    rows = activity_rows(spark, data_dir)
    return act.filter_cohort(rows, cohort).select("kind", "user_id", "object_id", "ts")


def site_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-wide rows and distinct users per kind and month of 2015."""
    return act.site_monthly_activity(activity_rows(spark, data_dir))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users who first became active in a month are active again in
    each later one, over all kinds of activity with a readable time."""
    parts = [normalize_log(read_table(spark, data_dir, source), source)
             .select("user_id", F.date_format(parse_wall_clock("ts", layout), "yyyy-MM").alias("month")) for source, layout in LAYOUTS.items()]
    return act.retention(reduce(DataFrame.unionByName, parts))


def heavy_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most active users with their share of all activity."""
    return act.heavy_users(activity_rows(spark, data_dir), top=100)


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, missing and out-of-year stamps and unknown blogs per log and kind."""
    posts = read_table(spark, data_dir, "post_log").select("blog_id")
    return act.quality_report(activity_rows(spark, data_dir), posts)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each job returns; tests compare the jobs with it.

ACTIVITY_ROWS_SQL = """
WITH activity AS (
  SELECT 'post_log' AS source, 'post' AS kind, user_id, blog_id AS object_id, ts,
         substr(ts, 1, 7) AS month, substr(ts, 1, 10) AS day
  FROM post_log
  UNION ALL
  SELECT 'browse_log', 'browse', user_id, blog_id, ts,
         substr(ts, 1, 4) || '-' || substr(ts, 5, 2),
         substr(ts, 1, 4) || '-' || substr(ts, 5, 2) || '-' || substr(ts, 7, 2)
  FROM browse_log
  UNION ALL
  SELECT 'reaction_log', kind, user_id, blog_id, ts, substr(ts, 1, 7), substr(ts, 1, 10)
  FROM reaction_log
  UNION ALL
  SELECT 'social_log', kind, dst_user, src_user, ts, substr(ts, 1, 7), substr(ts, 1, 10)
  FROM social_log
)
"""

ACTIVITY_TOTALS_SQL = ACTIVITY_ROWS_SQL + """
SELECT user_id, kind, CAST(count(*) AS BIGINT) AS n FROM activity GROUP BY user_id, kind
"""

MONTHLY_PERIOD_COUNTS_SQL = ACTIVITY_ROWS_SQL + """
SELECT user_id, kind, month, CAST(count(*) AS BIGINT) AS n
FROM activity WHERE month IS NOT NULL GROUP BY user_id, kind, month
"""

DAILY_BROWSE_COUNTS_SQL = ACTIVITY_ROWS_SQL + """
SELECT user_id, CAST(day AS DATE) AS day, CAST(count(*) AS BIGINT) AS n
FROM activity WHERE kind = 'browse' AND day IS NOT NULL GROUP BY user_id, day
"""

ACTIVE_PERIODS_SQL = ACTIVITY_ROWS_SQL + """
SELECT * FROM (
  SELECT user_id, 'month' AS grain, month AS period, CAST(count(*) AS BIGINT) AS n
  FROM activity WHERE kind = 'post' AND month IS NOT NULL GROUP BY user_id, month
  UNION ALL
  SELECT user_id, 'day', day, CAST(count(*) AS BIGINT)
  FROM activity WHERE kind = 'browse' AND day IS NOT NULL GROUP BY user_id, day
) WHERE n >= 4
"""

ACTIVE_PERIOD_COUNTS_SQL = "SELECT user_id, " \
    "CAST(count(*) FILTER (WHERE grain = 'month') AS BIGINT) AS active_post_months, " \
    "CAST(count(*) FILTER (WHERE grain = 'day') AS BIGINT) AS active_browse_days " \
    "FROM (" + ACTIVE_PERIODS_SQL + ") GROUP BY user_id"

MONTHLY_ACTIVITY_SERIES_SQL = ACTIVITY_ROWS_SQL + """
SELECT user_id, kind, CAST([""" + ", ".join(
    f"count(*) FILTER (WHERE substr(month, 6, 2) = '{m:02d}')" for m in range(1, 13)) + """] AS BIGINT[]) AS months
FROM activity
WHERE substr(month, 1, 4) = '2015' AND kind <> 'follow'
GROUP BY user_id, kind
"""

COHORT_ACTIVITY_SQL = ACTIVITY_ROWS_SQL + """
SELECT kind, user_id, object_id, ts FROM activity
WHERE user_id IN (SELECT user_id FROM growth_targets)
"""

SITE_MONTHLY_ACTIVITY_SQL = ACTIVITY_ROWS_SQL + """
SELECT kind, CAST(substr(month, 6, 2) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM activity WHERE substr(month, 1, 4) = '2015' GROUP BY kind, substr(month, 6, 2)
"""

HEAVY_USER_REPORT_SQL = ACTIVITY_ROWS_SQL + """
, totals AS (SELECT user_id, count(*) AS total FROM activity GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY total DESC, user_id) AS INTEGER) AS rank,
       user_id, CAST(total AS BIGINT) AS total,
       total / (SELECT sum(total) FROM totals) AS share
FROM totals ORDER BY total DESC, user_id LIMIT 100
"""

ACTIVITY_QUALITY_REPORT_SQL = ACTIVITY_ROWS_SQL + """
, copies AS (
  SELECT source, kind, user_id, object_id, ts, count(*) AS copies
  FROM activity GROUP BY source, kind, user_id, object_id, ts
), known AS (SELECT DISTINCT blog_id FROM post_log)
SELECT source, kind,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE ts IS NULL), 0) AS BIGINT) AS null_ts,
       CAST(coalesce(sum(copies) FILTER (WHERE ts IS NOT NULL AND substr(ts, 1, 4) <> '2015'), 0)
            AS BIGINT) AS outside_2015,
       CAST(CASE WHEN source = 'social_log' THEN NULL
                 ELSE coalesce(sum(copies) FILTER (WHERE k.blog_id IS NULL), 0) END AS BIGINT)
            AS unknown_blog
FROM copies c LEFT JOIN known k ON c.object_id = k.blog_id
GROUP BY source, kind
"""

MONTHLY_RETENTION_SQL = ACTIVITY_ROWS_SQL + """
, active AS (SELECT DISTINCT user_id, month FROM activity
  WHERE (source = 'browse_log' AND try_strptime(ts, '%Y%m%d %H:%M:%S') IS NOT NULL)
     OR (source <> 'browse_log' AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL)),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohort GROUP BY cohort_month)
SELECT cohort_month, month, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN cohort USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_users
"""

"""Aggregations over activity rows (see ``growthlens.sources.activity``).

Every operator is one or two hash aggregations keyed by the user, so Spark
combines rows map-side before the shuffle: the hot account that holds a tenth
of all page views reaches the reducer as one partial count per map task and
period, never as its raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.periods import month_number
from growthlens.sources.activity import SOURCES

MIN_EVENTS = 4


def activity_totals(activity: DataFrame) -> DataFrame:
    """``(user_id, kind, n)``: rows per user and kind, repeats and null ts included."""
    return activity.groupBy("user_id", "kind").agg(F.count(F.lit(1)).alias("n"))


def monthly_period_counts(activity: DataFrame) -> DataFrame:
    """``(user_id, kind, month, n)`` for rows with a written month, any year."""
    return (activity.filter(F.col("month").isNotNull())
            .groupBy("user_id", "kind", "month")
            .agg(F.count(F.lit(1)).alias("n")))


def daily_counts(activity: DataFrame, kind: str = "browse") -> DataFrame:
    """``(user_id, day date, n)`` for one kind, rows without a stamp left out."""
    return (activity.filter((F.col("kind") == kind) & F.col("day").isNotNull())
            .groupBy("user_id", "day")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("user_id", F.try_to_date("day", "yyyy-MM-dd").alias("day"), "n"))


def _grain_period(activity: DataFrame) -> DataFrame:
    """Posts counted per month, page views per day; other kinds dropped."""
    grain = F.when(F.col("kind") == "post", F.lit("month")).when(F.col("kind") == "browse", F.lit("day"))
    period = F.when(F.col("kind") == "post", F.col("month")).when(F.col("kind") == "browse", F.col("day"))
    return (activity.filter(F.col("kind").isin("post", "browse"))
            .select("user_id", grain.alias("grain"), period.alias("period"))
            .filter(F.col("period").isNotNull()))


def active_periods(activity: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """``(user_id, grain, period, n)``: user-months with ``min_events`` posts or
    more and user-days with ``min_events`` page views or more."""
    return (_grain_period(activity)
            .groupBy("user_id", "grain", "period")
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_events))


def active_period_counts(active: DataFrame) -> DataFrame:
    """``(user_id, active_post_months, active_browse_days)`` from ``active_periods``."""
    return (active.groupBy("user_id")
            .agg(F.count_if(F.col("grain") == "month").alias("active_post_months"),
                 F.count_if(F.col("grain") == "day").alias("active_browse_days")))


def monthly_series(activity: DataFrame, year: str = "2015") -> DataFrame:
    """``(user_id, kind, months array<bigint>)``: twelve zero-filled counts.

    One aggregation with twelve conditional counts, not a pivot and a join.
    """
    m = month_number("month")
    counts = [F.count_if(m == i) for i in range(1, 13)]
    return (activity.filter(F.substring("month", 1, 4) == year)
            .groupBy("user_id", "kind")
            .agg(F.array(*counts).alias("months")))


def site_monthly_activity(activity: DataFrame, year: str = "2015") -> DataFrame:
    """``(kind, month int, rows, users)`` for one year, exact distinct users."""
    return (activity.filter(F.substring("month", 1, 4) == year)
            .groupBy("kind", month_number("month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("user_id").alias("users")))


def heavy_users(activity: DataFrame, top: int = 100) -> DataFrame:
    """``(rank, user_id, total, share)`` for the ``top`` most active users.

    The top-k is a per-partition ``TakeOrderedAndProject`` merged on one task
    (``top`` rows per partition), the grand total a global aggregate of one
    row; only ``top`` rows are ever ranked with a window.
    """
    totals = activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    grand = totals.agg(F.sum("total").alias("_all"))
    leaders = totals.orderBy(F.desc("total"), F.asc("user_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("user_id")))
    return (leaders.crossJoin(F.broadcast(grand))
            .select(rank.cast("int").alias("rank"), "user_id", "total",
                    (F.col("total") / F.col("_all")).alias("share")))


def quality_report(activity: DataFrame, known_blogs: DataFrame) -> DataFrame:
    """Per source log and kind: rows, repeated rows, null and out-of-year
    stamps, and rows naming an unknown blog (null for the social log).

    Rows are first collapsed to distinct rows with a multiplicity, then to one
    row per (source, kind, object), so the join against the known blog ids
    sees each object once per kind however hot it is.

    Most rows occur once, so the first step holds nearly all of them.  Those of
    a log with one kind are told apart without source and kind, which keeps
    what a task holds small.
    """
    copies = F.count(F.lit(1)).alias("copies")
    parts, others = [], F.lit(True)
    for source, kinds in SOURCES.items():
        if len(kinds) == 1:
            log = F.col("source").eqNullSafe(source) & F.col("kind").eqNullSafe(kinds[0])
            parts.append(activity.filter(log).groupBy("user_id", "object_id", "ts").agg(copies)
                         .withColumns({"source": F.lit(source), "kind": F.lit(kinds[0])}))
            others &= ~log
    parts.append(activity.filter(others).groupBy("source", "kind", "user_id", "object_id", "ts").agg(copies))
    distinct_rows = reduce(DataFrame.unionByName, parts)
    year = F.substring("ts", 1, 4)
    per_object = (distinct_rows.groupBy("source", "kind", "object_id")
                  .agg(F.sum("copies").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"),
                       F.sum(F.when(F.col("ts").isNull(), F.col("copies"))).alias("null_ts"),
                       F.sum(F.when(F.col("ts").isNotNull() & (year != "2015"),
                                    F.col("copies"))).alias("outside_2015")))
    blogs = known_blogs.select(F.col("blog_id").alias("object_id")).distinct() \
        .withColumn("_known", F.lit(True))
    joined = per_object.join(blogs, "object_id", "left")
    unknown = F.when(F.col("source") != "social_log",
                     F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("rows"))), F.lit(0)))
    return (joined.groupBy("source", "kind")
            .agg(F.sum("rows").alias("rows"),
                 (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
                 F.coalesce(F.sum("null_ts"), F.lit(0)).alias("null_ts"),
                 F.coalesce(F.sum("outside_2015"), F.lit(0)).alias("outside_2015"),
                 unknown.cast("bigint").alias("unknown_blog")))


def retention(months: DataFrame) -> DataFrame:
    """``(cohort_month, month, cohort_users, active_users, retention)`` from rows of
    (user_id, month).  A user's cohort is their first month.

    Rows are reduced to one per user and month first, so an account with very
    many rows weighs no more than others.
    """
    active = months.where("month is not null").select("user_id", "month").distinct()
    first = active.groupBy("user_id").agg(F.collect_list("month").alias("months"))
    pairs = (first.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
             .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return pairs.select("cohort_month", "month", size.alias("cohort_users"), "active_users", (F.col("active_users") / size).alias("retention"))


def filter_cohort(rows: DataFrame, cohort: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows whose ``key`` is in ``cohort`` (a left semi join: each row at most
    once however often the cohort lists the user).  Adaptive execution picks a
    broadcast when the cohort proves small at run time and splits skewed keys
    otherwise."""
    return rows.join(cohort.select(key), key, "left_semi")

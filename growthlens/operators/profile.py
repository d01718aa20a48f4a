"""Per-user summaries: post lengths, the nine summary features and the
93-feature table used for modelling.

The feature table is two aggregations and two joins on ``user_id`` no matter
how many features it has:

1. activity rows are counted per ``(user, kind, month, day)``, where ``day`` is
   kept only for page views (the one kind with a daily threshold);
2. those partial counts are rolled up per user with conditional sums, giving
   the totals, the active months and days and all 84 monthly values at once;
3. the mean post length (its own aggregation) and the rollup are left-joined
   onto the cohort.  Both sides are already hash-partitioned by ``user_id``
   after their aggregations, so the joins add no further shuffle of activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.numeric import round_half_up_ratio
from growthlens.functions.periods import month_number
from growthlens.operators.activity import MIN_EVENTS
from growthlens.sources.activity import REACTION_KINDS, SERIES_KINDS, SOCIAL_KINDS

SUMMARY_FEATURES = ("avg_words", "active_post_months", "active_browse_days",
                    "n_comment", "n_vote_up", "n_vote_down", "n_favorite",
                    "n_follow", "n_letter")
SERIES_FEATURES = tuple(f"{kind}_m{m:02d}" for kind in SERIES_KINDS for m in range(1, 13))
FEATURE_COLUMNS = SUMMARY_FEATURES + SERIES_FEATURES  # 93 features, model order


def post_word_pairs(posts: DataFrame, lengths: DataFrame) -> DataFrame:
    """``(user_id, blog_id, words)``: every post row paired with every length
    row of its blog (repeats on either side multiply; unmatched rows drop)."""
    return (posts.select("user_id", "blog_id")
            .join(lengths.select("blog_id", "words"), "blog_id", "inner")
            .select("user_id", "blog_id", "words"))


def post_word_stats(posts: DataFrame, lengths: DataFrame) -> DataFrame:
    """``(user_id, posts, total_words, avg_words)`` over pairs with a word count.

    Both sides are collapsed per blog before the join (copies and word sums),
    so repeated lines cost a multiplication instead of extra joined rows.
    """
    lens = (lengths.filter(F.col("words").isNotNull())
            .groupBy("blog_id")
            .agg(F.count(F.lit(1)).alias("len_rows"), F.sum("words").alias("len_words")))
    authored = (posts.groupBy("blog_id", "user_id")
                .agg(F.count(F.lit(1)).alias("post_rows")))
    pairs = authored.join(lens, "blog_id", "inner")
    return (pairs.groupBy("user_id")
            .agg(F.sum(F.col("post_rows") * F.col("len_rows")).alias("posts"),
                 F.sum(F.col("post_rows") * F.col("len_words")).alias("total_words"))
            .withColumn("avg_words", round_half_up_ratio("total_words", "posts")))


def activity_rollup(activity: DataFrame, users: DataFrame | None = None, with_series: bool = False,
                    year: str = "2015", min_events: int = MIN_EVENTS) -> DataFrame:
    """Per user: totals per kind, active post months, active view days and,
    with ``with_series``, the 7 x 12 monthly counts of ``year``; only for the
    ``user_id`` values of ``users``, if given."""
    day_key = F.when(F.col("kind") == "browse", F.col("day"))
    counted = (activity.select("user_id", "kind", "month", day_key.alias("day"))
               .groupBy("user_id", "kind", "month", "day")
               .agg(F.count(F.lit(1)).alias("n")))
    if users is not None:
        # Right on the first aggregate: where the users can be broadcast, Spark
        # moves this down to the scans; where not, it joins counts, not raw rows.
        counted = counted.join(users.select("user_id"), "user_id", "left_semi")
    kind, n, month = F.col("kind"), F.col("n"), F.col("month")

    def total(k: str):
        return F.coalesce(F.sum(F.when(kind == k, n)), F.lit(0)).alias(f"n_{k}")

    aggs = [total(k) for k in ("post", "browse") + REACTION_KINDS + SOCIAL_KINDS]
    aggs.append(F.count_if((kind == "post") & month.isNotNull() & (n >= min_events))
                .alias("active_post_months"))
    aggs.append(F.count_if((kind == "browse") & F.col("day").isNotNull() & (n >= min_events))
                .alias("active_browse_days"))
    if with_series:
        in_year = F.substring(month, 1, 4) == year
        m = month_number(month)
        for k in SERIES_KINDS:
            for i in range(1, 13):
                aggs.append(F.coalesce(F.sum(F.when((kind == k) & in_year & (m == i), n)), F.lit(0))
                            .alias(f"{k}_m{i:02d}"))
    # Active posting months need per-month totals over all days; the post rows
    # carry no day, so each (user, post, month) group already is one month.
    return counted.groupBy("user_id").agg(*aggs)


def user_summary(users: DataFrame, activity: DataFrame, posts: DataFrame,
                 lengths: DataFrame, with_series: bool = False,
                 extra_totals: bool = False) -> DataFrame:
    """The summary features for every row of ``users`` (keyed by ``user_id``),
    zero where a user has no activity.  ``users`` keeps its other columns."""
    rollup = activity_rollup(activity, users, with_series=with_series)
    words = post_word_stats(posts, lengths).select("user_id", "avg_words")
    out = users.join(rollup, "user_id", "left").join(words, "user_id", "left")
    cols = list(SUMMARY_FEATURES) + (["n_post", "n_browse"] if extra_totals else [])
    if with_series:
        cols += list(SERIES_FEATURES)
    keep = [c for c in users.columns]
    return out.select(*keep, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def tier_profile(profile: DataFrame, tier_col: str = "tier") -> DataFrame:
    """Users and the mean of each summary feature per tier (null tier included)."""
    return (profile.groupBy(tier_col)
            .agg(F.count(F.lit(1)).alias("users"),
                 *[F.avg(c).alias(f"mean_{c}") for c in SUMMARY_FEATURES]))


def reception(posts: DataFrame, received: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``(user_id, posts, n_<kind>..., users)`` per author of ``posts``: how often
    and by how many different users the posts were met with each kind of
    ``received``.  A post counts for each of its authors.

    Rows are counted per post and user before they meet the authors, and per
    author and user before users are counted, so a very popular post is spread
    over tasks and brings each of its users once.
    """
    owned = posts.select(F.col("user_id").alias("author"), F.col("blog_id").alias("object_id")).distinct()
    names = [f"n_{kind}" for kind in kinds]
    per_post = received.groupBy("object_id", "user_id").agg(*(F.count_if(F.col("kind") == kind).alias(n) for kind, n in zip(kinds, names)))
    per_user = per_post.join(owned, "object_id").groupBy("author", "user_id").agg(*(F.sum(n).alias(n) for n in names))
    totals = per_user.groupBy("author").agg(*(F.sum(n).alias(n) for n in names), F.count(F.lit(1)).alias("users"))
    return (owned.groupBy("author").agg(F.count(F.lit(1)).alias("posts")).join(totals, "author", "left")
            .select(F.col("author").alias("user_id"), "posts", *(F.coalesce(n, F.lit(0)).alias(n) for n in (*names, "users"))))

"""The four activity logs as one typed table of activity rows.

Every log row becomes ``(source, kind, user_id, object_id, ts, month, day)``:

* posts (``kind = post``) and page views (``kind = browse``) credit the row to
  ``user_id`` and point at a blog post;
* reactions keep their own kind (comment, vote_up, vote_down, favorite);
* social rows (follow, letter) are credited to ``dst_user``, the second field
  of the line, with ``src_user`` as the object.

``month`` (``yyyy-MM``) and ``day`` (``yyyy-MM-dd``) are read from the written
stamp in the layout of each log.  The result is a union of four narrow
projections: asking for fewer kinds or columns prunes whole scans, and a
filter on ``kind`` is folded into each branch by the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.periods import COMPACT, ISO, written_day, written_month
from growthlens.sources.tables import read_table

REACTION_KINDS = ("comment", "vote_up", "vote_down", "favorite")
SOCIAL_KINDS = ("follow", "letter")
ALL_KINDS = ("post", "browse") + REACTION_KINDS + SOCIAL_KINDS
# Kinds that have a monthly series in the feature table (follows have none).
SERIES_KINDS = ("post", "browse", "comment", "vote_up", "vote_down", "favorite", "letter")

SOURCES = {
    "post_log": ("post",),
    "browse_log": ("browse",),
    "reaction_log": REACTION_KINDS,
    "social_log": SOCIAL_KINDS,
}
LAYOUTS = {"post_log": ISO, "browse_log": COMPACT, "reaction_log": ISO, "social_log": ISO}

ACTIVITY_COLUMNS = ("source", "kind", "user_id", "object_id", "ts", "month", "day")


def normalize_log(df: DataFrame, source: str) -> DataFrame:
    """Project one raw log (as read) onto the activity columns."""
    layout = LAYOUTS[source]
    if source == "post_log":
        kind, user, obj = F.lit("post"), F.col("user_id"), F.col("blog_id")
    elif source == "browse_log":
        kind, user, obj = F.lit("browse"), F.col("user_id"), F.col("blog_id")
    elif source == "reaction_log":
        kind, user, obj = F.col("kind"), F.col("user_id"), F.col("blog_id")
    elif source == "social_log":
        kind, user, obj = F.col("kind"), F.col("dst_user"), F.col("src_user")
    else:
        raise ValueError(f"unknown activity log {source!r}")
    return df.select(
        F.lit(source).alias("source"),
        kind.alias("kind"),
        user.alias("user_id"),
        obj.alias("object_id"),
        F.col("ts"),
        written_month("ts", layout).alias("month"),
        written_day("ts", layout).alias("day"),
    )


def activity_rows(spark: SparkSession, data_dir: str,
                  kinds: Iterable[str] | None = None) -> DataFrame:
    """All activity rows of the requested kinds (default: all eight).

    Only the logs holding a requested kind are scanned.
    """
    wanted = set(kinds) if kinds is not None else set(ALL_KINDS)
    unknown = wanted - set(ALL_KINDS)
    if unknown:
        raise ValueError(f"unknown activity kinds: {sorted(unknown)}")
    parts = []
    for source, source_kinds in SOURCES.items():
        hit = wanted.intersection(source_kinds)
        if not hit:
            continue
        part = normalize_log(read_table(spark, data_dir, source), source)
        if len(source_kinds) > 1 and len(hit) < len(source_kinds):
            part = part.filter(F.col("kind").isin(sorted(hit)))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

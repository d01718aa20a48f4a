"""Exact duplicates: group by a 128-bit content hash, then by the bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 keep: str = "smallest", content_hash=_content_hash) -> DataFrame:
    """One row per input row: its id, ``keep_id`` (the row of its group that
    stays), ``group_size``, ``kept`` and ``text_sha256``.

    Rows are grouped by (content hash, text): Spark compares the texts
    themselves inside a hash, so two texts whose hashes collide stay apart.
    Copies are combined before the shuffle, so a text with any number of copies
    leaves each task once; only ids and digests are joined back.

    A null text counts as empty.  Rows that repeat an id with the same text
    count in ``group_size`` and share one decision.  A null id is kept only if
    its group has no other id.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    chosen = F.max("id") if keep == "largest" else F.min("id")
    groups = (rows.groupBy(content_hash(F.col("text")).alias("hash"), "text")
              .agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = rows.select("id", content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      keep: str = "smallest", content_hash=_content_hash) -> DataFrame:
    """The rows that stay, with all their columns: one for each distinct text.

    Of rows that repeat both the id and the text, the one whose other columns
    come first (or last, with ``keep="largest"``) stays.  Null and empty texts
    are one text.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = [c for c in docs.columns if c != text_column]
    # A null id comes last in either direction.
    known = F.col(id_column).isNull() if keep == "smallest" else F.col(id_column).isNotNull()
    row = F.struct(known.alias("known"), F.col(id_column).alias("id"),
                   F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(text_column).isNull().alias("no_text"))
    chosen = (F.max if keep == "largest" else F.min)(row)
    stay = (docs.groupBy(content_hash(text).alias("__hash"), text.alias("__text")).agg(chosen.alias("__kept")))
    return stay.select(*(
        F.when(~F.col("__kept.no_text"), F.col("__text")).alias(c) if c == text_column else F.col(f"__kept.row.`{c}`").alias(c)
        for c in docs.columns))

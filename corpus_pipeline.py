"""A training corpus from raw documents: language filter, exact and near
duplicates, a mix of sources, and token ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm import exact_dedup, jobs, language, mixing, near_dedup
from growthlens.session import scratch_path


LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that are mostly in one of the labelled languages: those
    whose words belong to it with a mean probability of a half or more.  Texts
    without a letter, null and empty ones among them, go.  Without any labelled
    document, all texts with a letter stay."""
    if docs.where("lang is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = language.fit_languages(docs, docs.select("doc_id", "lang"))
    tagged = language.tag_languages(docs, model, prefix="__lang_")
    known = (F.col("__lang_pred") != language.UNKNOWN) & (F.col("__lang_score") >= LEAST_LANGUAGE_SCORE)
    return tagged.where(known).select(*(F.col(f"`{c}`") for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the newest of documents with the same text."""
    return exact_dedup.drop_exact_copies(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word
    shingles."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives sources their target weights: a document is left out, or stands as
    often as the mix takes it."""
    taken = mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as digests with a check of the way back."""
    return jobs.bpe_digests(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, each result stored in
    the session's shared folder, and returns the last."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

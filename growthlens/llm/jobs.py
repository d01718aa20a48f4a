"""Corpus jobs over the tables of one folder; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm import byte_bpe, exact_dedup, language, mixing, near_dedup, neighbours, quality, repeats, token_store, toxicity
from growthlens.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def binary_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as binary token ids and reports what the files hold
    for each: its place, its number of ids and their checksum."""
    folder = scratch_path(spark, "tokens")
    token_store.write_tokens(_table(spark, data_dir, "documents"), _tokenizer_path("word_bpe_49k.json"), folder,
                             by_word=True)
    return token_store.read_tokens(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes all documents; digests of the ids and of the bytes
    that come back."""
    return bpe_digests(_table(spark, data_dir, "documents"))


def bpe_digests(docs: DataFrame) -> DataFrame:
    ranks = byte_bpe.read_ranks(_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays: the newest id."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents"), keep="largest")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents whose three-word shingles agree to 85% or more."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all documents with source weights 1, 2, 3 in turn, to as many words
    as they have, no document more than three times."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs, docs.where(_fold(4) != 2).select("doc_id", "lang"))
    return language.tag_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.size("lang_spans").alias("n_spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside fold 0 of 5."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0).select("doc_id", "toxic"))
    score = F.col("toxic_score")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
        F.col("toxic_spans").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside fold 2 of 4."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.where(_fold(4) != 2).select("doc_id", "quality"))
    score = F.col("quality_score")
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest others of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents without the passages of 50 bytes or more that
    an earlier document has."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

"""Blog-text jobs: tokens, word vectors, document vectors and similarity."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators import text as txt
from growthlens.operators.related import most_similar
from growthlens.sources.tables import read_table

VECTOR_SIZE = 3
SEED = 1234
TRAINING_PARTITIONS = 8


def tokenize_blog_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's tokens after its title line, with their count."""
    return txt.tokenize(read_table(spark, data_dir, "blog_texts"), "blog_id")


def _model(spark: SparkSession, data_dir: str):
    """Tokens of every text and one Word2Vec model trained on them, in
    ``TRAINING_PARTITIONS`` parts on any cluster, so its vectors don't depend on
    the number of cores."""
    docs = tokenize_blog_texts(spark, data_dir)
    return docs, txt.fit_word_vectors(docs, size=VECTOR_SIZE, min_count=0, seed=SEED,
                                      num_partitions=TRAINING_PARTITIONS)


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One size-3 word-vector model over all texts: each distinct token's vector."""
    _, model = _model(spark, data_dir)
    return txt.word_vector_table(model)


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trained word vector of every text (zeros without tokens)."""
    docs, model = _model(spark, data_dir)
    vectors = txt.mean_token_vectors(docs, txt.word_vector_table(model), "blog_id", VECTOR_SIZE)
    return vectors.select("blog_id", "vector")


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of the first text with tokens (smallest id) against every other."""
    docs, model = _model(spark, data_dir)
    vectors = txt.mean_token_vectors(docs, txt.word_vector_table(model), "blog_id", VECTOR_SIZE)
    # Read twice (to find the query, then to compare); keep it rather than
    # recompute the explode and join.
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    return txt.cosine_against_query(vectors, "blog_id", query_filter=F.col("n_tokens") > 0)


def related_blog_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other texts of every text with tokens."""
    docs, model = _model(spark, data_dir)
    vectors = txt.mean_token_vectors(docs, txt.word_vector_table(model), "blog_id", VECTOR_SIZE)
    return most_similar(vectors.where("n_tokens > 0"), 10, "blog_id")


TOKENIZE_BLOG_TEXTS_SQL = """
WITH body AS (
  SELECT blog_id,
         CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, strpos(text, chr(10)) + 1) ELSE '' END AS rest
  FROM blog_texts
), toks AS (
  SELECT blog_id, list_filter(regexp_split_to_array(rest, '[ \\n]'), lambda t: t <> '') AS tokens FROM body
)
SELECT blog_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM toks
"""

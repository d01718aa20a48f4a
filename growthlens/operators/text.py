"""Blog text: tokens, word vectors, document vectors and cosine similarity.

Tokens are what is left after the title line, split on spaces and line
breaks; case, punctuation, tabs and non-ASCII letters are kept as written.

A document vector is the mean of its tokens' vectors, where a token without a
vector still counts in the divisor.  Documents are exploded to
``(doc, token, copies)`` and joined with the word-vector table on the token,
so the vocabulary stays a distributed table however large it grows; adaptive
execution broadcasts it when it proves small and splits hot tokens when it
is not.  Similarity is one query document against all others: the query's
single vector row is broadcast, never a pairwise cross product.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.texts import after_title
from growthlens.functions.vectors import cosine


def tokens(text: str | Column = "text") -> Column:
    """Tokens of the text after its first line, in order, empty tokens dropped."""
    return F.array_remove(F.split(F.coalesce(after_title(text), F.lit("")), "[ \n]"), "")


def tokenize(docs: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``(id, tokens array<string>, n_tokens int)``."""
    return (docs.select(id_col, tokens(text_col).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens").cast("int")))


def fit_word_vectors(token_docs: DataFrame, size: int = 3, min_count: int = 0, seed: int = 1234,
                     num_partitions: int = 1, max_iter: int = 1, tokens_col: str = "tokens"):
    """One Word2Vec model over every document's tokens."""
    w2v = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, numPartitions=num_partitions,
                   maxIter=max_iter, inputCol=tokens_col, outputCol="_vec")
    return w2v.fit(token_docs.select(tokens_col))


def word_vector_table(model) -> DataFrame:
    """``(word, vector array<double>)`` of a fitted Word2Vec model."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def mean_token_vectors(token_docs: DataFrame, word_vectors: DataFrame, id_col: str,
                       width: int, tokens_col: str = "tokens") -> DataFrame:
    """``(id, vector array<double>, n_tokens int)``: sum of token vectors over
    the token count; zeros for a document without tokens.

    Each document's tokens are first counted per distinct token, so a word
    repeated a thousand times in one text joins once.
    """
    counted = (token_docs.select(id_col, F.explode(tokens_col).alias("word"))
               .groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("copies")))
    sums = [F.sum(F.element_at("vector", i + 1) * F.col("copies")) for i in range(width)]
    summed = (counted.join(word_vectors.select("word", "vector"), "word", "inner")
              .groupBy(id_col).agg(F.array(*sums).alias("_sum")))
    zero = F.array_repeat(F.lit(0.0), width)
    docs = token_docs.select(id_col, F.size(tokens_col).cast("int").alias("n_tokens"))
    return (docs.join(summed, id_col, "left")
            .select(id_col,
                    F.when(F.col("n_tokens") > 0,
                           F.transform(F.coalesce("_sum", zero), lambda v: v / F.col("n_tokens")))
                    .otherwise(zero).alias("vector"),
                    "n_tokens"))


def cosine_against_query(doc_vectors: DataFrame, id_col: str, vector_col: str = "vector",
                         query_filter: Column | None = None) -> DataFrame:
    """``(id, cosine)`` of every document other than the query, which is the
    smallest id passing ``query_filter``.  Null for a zero vector."""
    candidates = doc_vectors if query_filter is None else doc_vectors.filter(query_filter)
    query_id = candidates.agg(F.min(id_col).alias("_qid"))
    query = (doc_vectors.join(query_id, doc_vectors[id_col] == query_id["_qid"], "inner")
             .select(F.col(vector_col).alias("_qvec"), "_qid"))
    return (doc_vectors.crossJoin(F.broadcast(query))
            .filter(F.col(id_col) != F.col("_qid"))
            .select(id_col, cosine(vector_col, "_qvec").alias("cosine")))

"""Term weighting: vocabularies, per-post term counts and TF-IDF.

Per-post term counting explodes token arrays and aggregates on (post, term) with map-side
partial aggregation. Vocabularies are bounded by their size parameters before they are broadcast;
an unbounded vocabulary (count vectors) is broadcast only after its size has been checked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.sources.tables import bounded_broadcast

# Vocabularies up to this many terms are broadcast to the executors for the term joins.
MAX_BROADCAST_TERMS = 2_000_000
# Terms that one task counts and weighs: its memory doesn't grow with the corpus.
TERMS_PER_TASK = 1_000_000


def document_frequency(corpus: DataFrame, tokens_col: str) -> DataFrame:
    """(term, df): the number of rows whose tokens contain the term."""
    return (corpus.select(F.explode(F.array_distinct(F.col(tokens_col))).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("df")))


def _counting_tasks(corpus: DataFrame, tokens_col: str) -> int:
    """In how many tasks to count the terms of posts: given, as their shuffled bytes say little about the memory they take."""
    n_terms = corpus.agg(F.sum(F.greatest(F.size(tokens_col), F.lit(0)))).first()[0] or 0
    return max(corpus.sparkSession.sparkContext.defaultParallelism, math.ceil(n_terms / TERMS_PER_TASK))


def topic_dictionary(corpus: DataFrame, tokens_col: str = "tokens", no_below: int = 5,
                     no_above: float = 0.5, keep_n: int | None = 100_000) -> DataFrame:
    """(term, df) with no_below <= df <= floor(no_above * N); then the ``keep_n`` highest df, ties by term.

    N counts every row, empty ones included.
    """
    n = corpus.count()
    kept = document_frequency(corpus, tokens_col).where(
        (F.col("df") >= no_below) & (F.col("df") <= math.floor(no_above * n)))
    if keep_n is not None and kept.count() > keep_n:
        kept = kept.orderBy(F.col("df").desc(), F.col("term").asc()).limit(keep_n)
    return kept


def bag_of_words(corpus: DataFrame, vocabulary: DataFrame, tokens_col: str = "tokens",
                 key: str = "post_id") -> DataFrame:
    """(key, term, count) for vocabulary terms only; a post without vocabulary terms has no rows.

    Other terms are left out before the counting, so they aren't shuffled while the vocabulary can be broadcast. A post's
    terms are counted only after the shuffle, in tasks of about ``TERMS_PER_TASK``: they rarely repeat enough to sum before.
    """
    vocab = bounded_broadcast(vocabulary.select("term"), MAX_BROADCAST_TERMS)
    return (corpus.select(key, F.explode(F.col(tokens_col)).alias("term")).join(vocab, "term")
            .repartition(_counting_tasks(corpus, tokens_col), key)
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def count_vectorizer_vocabulary(corpus: DataFrame, tokens_col: str = "tokens", min_df: int = 5,
                                max_df: float = 0.95) -> DataFrame:
    """(term, df) with min_df <= df <= max_df * N; an empty vocabulary is an error."""
    n = corpus.count()
    vocab = document_frequency(corpus, tokens_col).where(
        (F.col("df") >= min_df) & (F.col("df") <= max_df * n))
    if vocab.isEmpty():
        raise ValueError("empty vocabulary: no term is frequent enough (or every term is too frequent)")
    return vocab


def tfidf_vocabulary(corpus: DataFrame, terms_col: str = "terms", max_features: int = 5000) -> DataFrame:
    """(term, term_id, df): the ``max_features`` terms of highest total count (ties by term), numbered alphabetically."""
    exploded = corpus.select(F.explode(F.col(terms_col)).alias("term"))
    totals = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    dfs = document_frequency(corpus, terms_col)
    vocab = top.join(dfs, "term").select("term", "df")
    return vocab.withColumn("term_id", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def tfidf(corpus: DataFrame, vocabulary: DataFrame, n_docs: int, terms_col: str = "terms",
          key: str = "post_id") -> DataFrame:
    """(key, term, term_id, weight): count * (ln((1+N)/(1+df)) + 1), L2-normalised per post.

    Terms outside the vocabulary are left out first. The others are partitioned by ``key`` once, with about
    ``TERMS_PER_TASK`` in a partition; counting per (key, term) and the per-post norm reuse that partitioning.
    """
    vocab = bounded_broadcast(vocabulary.select("term", "term_id", "df"), MAX_BROADCAST_TERMS)
    counts = (corpus.select(key, F.explode(F.col(terms_col)).alias("term")).join(vocab, "term")
              .repartition(_counting_tasks(corpus, terms_col), key)
              .groupBy(key, "term", "term_id", "df").agg(F.count(F.lit(1)).alias("count")))
    weighted = counts.withColumn(
        "raw", F.col("count") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return weighted.select(key, "term", "term_id", (F.col("raw") / norm).alias("weight"))

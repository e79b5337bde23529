"""Feature job blocks: topic mixture, TF-IDF/LSA, and the assembled per-post feature table.

Corpus-level models are fitted once (only model-sized data reaches the driver) and then applied
lazily; every block is keyed by ``post_id`` and joined back, so rows never depend on position.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import text as TX
from feedlens.functions.time import parse_datetime
from feedlens.operators import svd as S
from feedlens.operators import terms as TM
from feedlens.operators.features import engagement_features, text_statistics, widen
from feedlens.operators.resolve import ensure_clean_text
from feedlens.operators.topic_model import TopicModel, fit_topics, load_topic_model, post_blocks, save_topic_model, topic_mixtures
from feedlens.session import materialize
from feedlens.sources.posts import dedupe_posts
from feedlens.sources.tables import require_columns, require_rows


def topic_block(corpus: DataFrame, tokens_col: str = "tokens", n_topics: int = 6, no_below: int = 5,
                no_above: float = 0.5, keep_n: int = 100_000, seed: int = 42, max_iter: int = 10,
                key: str = "post_id"):
    """(key, topic_0..topic_{k-1}) for every corpus row, and the fitted model.

    An empty vocabulary gives all-zero shares and no model.
    """
    vocabulary = materialize(TM.topic_dictionary(corpus, tokens_col, no_below, no_above, keep_n), "vocabulary")
    if vocabulary.isEmpty():
        return corpus.select(key, *[F.lit(0.0).alias(f"topic_{i}") for i in range(n_topics)]), None
    blocks = post_blocks(TM.bag_of_words(corpus, vocabulary, tokens_col, key), key)
    model = fit_topics(blocks, vocabulary, n_topics, passes=max_iter, seed=seed, learning_decay=0.5)
    return widen(topic_mixtures(model, blocks, corpus, key), "mixture", "topic", n_topics, key), model


def apply_topic_model(model: TopicModel | None, corpus: DataFrame, n_topics: int = 6, tokens_col: str = "tokens",
                      key: str = "post_id") -> DataFrame:
    """Topic shares of new posts under a fitted model; terms that it doesn't know are ignored, no model gives zeros."""
    if model is None:
        return corpus.select(key, *[F.lit(0.0).alias(f"topic_{i}") for i in range(n_topics)])
    blocks = post_blocks(TM.bag_of_words(corpus, model.weights, tokens_col, key), key)
    return widen(topic_mixtures(model, blocks, corpus, key), "mixture", "topic", model.k, key)


@dataclass
class LsaModel:
    vocabulary: list[str]
    df: list[int]
    n_docs: int
    components: np.ndarray
    singular_values: np.ndarray = field(default_factory=lambda: np.zeros(0))


def lsa_block(corpus: DataFrame, terms_col: str = "terms", max_features: int = 5000, components: int = 50,
              seed: int = 42, power_iter: int = 5, key: str = "post_id", use_lsa: bool = True):
    """(key, lsa) for every corpus row and the fitted :class:`LsaModel`.

    The TF-IDF matrix (posts x V terms, uncentred) is projected onto its top
    c = min(components, max(V - 1, 1)) right singular vectors; posts without terms get zeros.
    With ``use_lsa`` False the block is the TF-IDF rows themselves (key, term, weight), and the model has no components.
    """
    corpus = corpus.select(key, terms_col).cache()
    n_docs = corpus.count()
    vocab_df = TM.tfidf_vocabulary(corpus, terms_col, max_features).cache()
    vocab_rows = vocab_df.orderBy("term_id").collect()
    weights = TM.tfidf(corpus, vocab_df, n_docs, terms_col, key)
    if not use_lsa:
        return weights.select(key, "term", "weight"), LsaModel(
            [r.term for r in vocab_rows], [int(r.df) for r in vocab_rows], n_docs, np.zeros((len(vocab_rows), 0)))
    v = len(vocab_rows)
    c = min(components, max(v - 1, 1))
    if v == 0:
        zeros = corpus.select(key, F.array_repeat(F.lit(0.0), c).alias("lsa"))
        return zeros, LsaModel([], [], n_docs, np.zeros((0, c)))
    # Written first: otherwise the few tasks of the passes would also do all the counting and sorting of terms.
    rows = materialize(S.sparse_rows(weights, key), "term-weights").coalesce(S.svd_partitions(n_docs))
    w, sing = S.randomized_svd(rows, v, c, power_iter=power_iter, seed=seed)
    proj = S.project_sparse(rows, w, key, "lsa")
    block = (corpus.select(key).join(proj, key, "left")
             .select(key, F.coalesce("lsa", F.array_repeat(F.lit(0.0), c)).alias("lsa")))
    model = LsaModel([r.term for r in vocab_rows], [int(r.df) for r in vocab_rows], n_docs, w, sing)
    return block, model


def save_lsa_model(model: LsaModel, spark, path: str) -> None:
    """Persist vocabulary, document frequencies and components as Parquet plus a small JSON header."""
    rows = [(i, t, d, [float(x) for x in model.components[i]]) for i, (t, d) in enumerate(zip(model.vocabulary, model.df))]
    spark.createDataFrame(rows, "term_id int, term string, df bigint, component array<double>") \
        .write.mode("overwrite").parquet(os.path.join(path, "terms"))
    meta = {"n_docs": model.n_docs, "singular_values": [float(x) for x in model.singular_values]}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(os.path.join(path, "meta"))


def load_lsa_model(spark, path: str) -> LsaModel:
    """Load a model written by :func:`save_lsa_model`."""
    terms = spark.read.parquet(os.path.join(path, "terms")).orderBy("term_id").collect()
    meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
    comps = np.array([r.component for r in terms]) if terms else np.zeros((0, 1))
    return LsaModel([r.term for r in terms], [r.df for r in terms], meta["n_docs"], comps,
                    np.array(meta["singular_values"]))


def apply_lsa_model(model: LsaModel, corpus: DataFrame, terms_col: str = "terms", key: str = "post_id") -> DataFrame:
    """Project new posts with a saved model (its vocabulary, IDF and components).

    A model without components gives the TF-IDF rows (key, term, weight).
    """
    spark = corpus.sparkSession
    vocab = spark.createDataFrame([(t, i, d) for i, (t, d) in enumerate(zip(model.vocabulary, model.df))],
                                  "term string, term_id int, df bigint")
    weights = TM.tfidf(corpus, vocab, model.n_docs, terms_col, key)
    c = model.components.shape[1]
    if not c:
        return weights.select(key, "term", "weight")
    proj = S.project_sparse(S.sparse_rows(weights, key), model.components, key, "lsa")
    return (corpus.select(key).join(proj, key, "left")
            .select(key, F.coalesce("lsa", F.array_repeat(F.lit(0.0), c)).alias("lsa")))


def fit_and_save(posts: DataFrame, vectorizing_stop_words, path: str) -> None:
    """Fit the topic and the TF-IDF/LSA model on ``posts`` (post_id, text) and write both below ``path``."""
    posts = materialize(posts.select("post_id", "text"), "fitted-posts")
    _, topics = topic_block(posts.select("post_id", TX.tokenize_alpha("text").alias("tokens")))
    _, lsa = lsa_block(posts.select("post_id", TX.tokenize_ngrams("text", vectorizing_stop_words).alias("terms")))
    if topics is not None:
        save_topic_model(topics, os.path.join(path, "lda"))
    posts.sparkSession.createDataFrame([(topics is not None,)], "topics boolean").write.mode("overwrite").parquet(os.path.join(path, "fitted"))
    save_lsa_model(lsa, posts.sparkSession, os.path.join(path, "tfidf_lsa"))


def score_posts(posts: DataFrame, vectorizing_stop_words, path: str, n_topics: int = 6) -> DataFrame:
    """(post_id, topic_0 .. , lsa) of new ``posts`` (post_id, text) with the models that :func:`fit_and_save` wrote.

    Nothing is fitted anew: unknown terms are ignored and document frequencies stay those of the fitted posts, so a
    post's values don't depend on the posts beside it.
    """
    spark = posts.sparkSession
    posts = materialize(posts.select("post_id", "text"), "new-posts")
    fitted = spark.read.parquet(os.path.join(path, "fitted")).first()["topics"]
    model = load_topic_model(spark, os.path.join(path, "lda")) if fitted else None
    topics = apply_topic_model(model, posts.select("post_id", TX.tokenize_alpha("text").alias("tokens")), n_topics)
    terms = posts.select("post_id", TX.tokenize_ngrams("text", vectorizing_stop_words).alias("terms"))
    return topics.join(apply_lsa_model(load_lsa_model(spark, os.path.join(path, "tfidf_lsa")), terms), "post_id")


def row_features(stored: DataFrame) -> DataFrame:
    """The deterministic block of the feature table: one row per post (most advanced stored version),
    with clean_text, parsed time, engagement and text statistics of clean_text; post_id first.

    Fails clearly on empty input or without a text column.
    """
    require_columns(stored, ["post_id", "text"], "stored posts")
    require_rows(stored, "stored posts")
    posts = dedupe_posts(stored)
    posts = ensure_clean_text(posts)
    if "_id" in posts.columns:
        posts = posts.drop("_id")
    base_cols = [c for c in posts.columns if c != "post_id"]
    posts = posts.withColumn("created_utc_parsed", parse_datetime(posts, "created_utc"))
    out = text_statistics(engagement_features(posts), "clean_text")
    return out.select("post_id", *base_cols, "created_utc_parsed", "engagement_raw", "engagement_norm",
                      "text_length", "word_count", "avg_word_len", "has_url", "uppercase_ratio", "punctuation_count")


@dataclass
class FeatureJobResult:
    features: DataFrame
    output_path: str | None
    models: dict


def feature_job(stored: DataFrame, lexicon: DataFrame, vectorizing_stop_words, out_path: str | None = None,
                n_topics: int = 6, no_below: int = 5, no_above: float = 0.5, tfidf_max_features: int = 5000,
                lsa_components: int = 50, use_lsa: bool = True, embed: bool = False, encoder_factory=None,
                embed_dim: int | None = None, upsert_store: DataFrame | None = None,
                upsert_root: str | None = None, save_models_to: str | None = None, limit: int | None = None,
                text_col: str = "clean_text") -> FeatureJobResult:
    """Per-post feature table: time, sentiment, topic mixture, TF-IDF/LSA, engagement, text statistics
    and optional embeddings, one row per post (post_id first), written as CSV and optionally upserted.

    Sentiment, topics, TF-IDF and the text statistics read ``clean_text`` by default; every block is
    joined back on post_id.
    """
    from feedlens.operators.embed import embed_text
    from feedlens.operators.sentiment import sentiment_scores
    from feedlens.operators.svd import reduce_embeddings
    from feedlens.sources.files import upsert, write_csv, write_snapshot
    from feedlens.sources.posts import latest_posts

    if limit:
        stored = latest_posts(stored, limit).drop("rank")
    base = row_features(stored).cache()
    corpus = base.select("post_id", F.col(text_col).alias("_t"))
    sent = sentiment_scores(corpus, lexicon, "_t")
    topics, lda_model = topic_block(
        corpus.select("post_id", TX.tokenize_alpha("_t").alias("tokens")), "tokens", n_topics, no_below, no_above)
    terms = corpus.select("post_id", TX.tokenize_ngrams("_t", vectorizing_stop_words).alias("terms"))
    lsa, lsa_model = lsa_block(terms, "terms", tfidf_max_features, lsa_components, use_lsa=use_lsa)
    out = base.join(sent, "post_id", "left").join(topics, "post_id", "left")
    if use_lsa:
        width = lsa_model.components.shape[1] if lsa_model.components.size else 1
        out = out.join(widen(lsa, "lsa", "tfidf_lsa", width), "post_id", "left")
    if embed:
        if encoder_factory is None:
            raise ValueError("embedding requested but no encoder was supplied")
        vecs = embed_text(corpus.withColumnRenamed("_t", "text"), encoder_factory, "text")
        if embed_dim:
            vecs = reduce_embeddings(vecs, "embedding", embed_dim, out="embedding")
        width = vecs.select(F.max(F.size("embedding"))).first()[0] or 0
        out = out.join(widen(vecs, "embedding", "embedding", width), "post_id", "left")
    models = {"lda": lda_model, "lsa": lsa_model}
    if save_models_to:
        if lda_model is not None:
            save_topic_model(lda_model, os.path.join(save_models_to, "lda"))
        save_lsa_model(lsa_model, stored.sparkSession, os.path.join(save_models_to, "tfidf_lsa"))
    out = materialize(out, "features")
    if out_path:
        write_csv(out, out_path, single_file=False)
    if upsert_store is not None and upsert_root:
        write_snapshot(upsert(upsert_store, out, "post_id"), upsert_root, uuid.uuid4().hex)
    return FeatureJobResult(out, out_path, models)

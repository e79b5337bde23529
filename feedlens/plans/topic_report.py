"""Topic report: an 8-topic batch model over post texts, its keywords, examples and coherence."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import text as TX
from feedlens.operators import terms as TM
from feedlens.operators import topics as TP
from feedlens.operators.topic_model import TopicModel, fit_topics, post_blocks, topic_keywords, topic_mixtures
from feedlens.session import materialize
from feedlens.sources.files import write_csv
from feedlens.sources.tables import require_columns

log = logging.getLogger(__name__)


@dataclass
class ReportModel:
    model: TopicModel
    mixtures: DataFrame
    keywords: DataFrame
    k: int


@dataclass
class TopicReport:
    summary: DataFrame
    assignments: DataFrame
    coherence: DataFrame
    mean_coherence: float | None


def fit_report_model(posts: DataFrame, stop_words, k: int = 8, n_keywords: int = 12, min_df: int = 5,
                     max_df: float = 0.95, max_iter: int = 10, seed: int = 42, text_col: str = "text",
                     key: str = "post_id") -> ReportModel:
    """Fit the report model on lower-cased words (2+ word characters, minus stop words), in batch updates.

    Every term within the document-frequency bounds is kept, whatever their number.
    """
    require_columns(posts, [text_col], "topic report input")
    corpus = posts.select(key, TX.tokenize_words(text_col, stop_words).alias("tokens")).cache()
    vocabulary = materialize(TM.count_vectorizer_vocabulary(corpus, "tokens", min_df, max_df), "vocabulary")
    blocks = post_blocks(TM.bag_of_words(corpus, vocabulary, "tokens", key), key)
    model = fit_topics(blocks, vocabulary, k, passes=max_iter, seed=seed)
    return ReportModel(model, topic_mixtures(model, blocks, posts, key), topic_keywords(model, n_keywords), k)


def topic_report(posts: DataFrame, stop_words, out_dir: str | None = None, k: int = 8, n_keywords: int = 12,
                 n_examples: int = 5, seed: int = 42, text_col: str = "text", key: str = "post_id") -> TopicReport:
    """Fit the model, assign each post its dominant topic, summarise topics and score coherence.

    Writes the summary and every input row with dominant_topic and topic_confidence under ``out_dir``.
    """
    posts = posts.cache()
    fitted = fit_report_model(posts, stop_words, k, n_keywords, seed=seed, text_col=text_col, key=key)
    mix = fitted.mixtures.cache()
    assigned = TP.dominant_topic(mix, "mixture").select(key, "dominant_topic", "topic_confidence")
    rows = posts.join(assigned, key, "left")
    examples = TP.topic_examples(rows, n_examples, text_col=text_col, key=key)
    summary = TP.topic_summary(fitted.keywords, examples, k)
    corpus = posts.select(key, TX.whitespace_tokens(text_col).alias("tokens"))
    coherence = TP.topic_coherence(fitted.keywords.select("topic_id", "term"), corpus, "tokens", key)
    mean = coherence.agg(F.avg("coherence")).first()[0]
    log.info("topic coherence (mean over topics): %s", mean)
    if out_dir:
        write_csv(summary, f"{out_dir}/topic_summary")
        write_csv(rows, f"{out_dir}/features_with_topics", single_file=False)
    return TopicReport(summary, rows, coherence, mean)
